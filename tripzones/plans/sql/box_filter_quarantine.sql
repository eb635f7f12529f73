-- Rows the boxes drop, with the first failing bound.
SELECT *, CASE
  WHEN NOT coalesce(pickup_latitude > 38 AND pickup_latitude < 43 AND NOT isnan(pickup_latitude), false) THEN 'pickup_latitude'
  WHEN NOT coalesce(pickup_longitude > -75 AND pickup_longitude < -72 AND NOT isnan(pickup_longitude), false) THEN 'pickup_longitude'
  WHEN NOT coalesce(dropoff_latitude > 36 AND dropoff_latitude < 44 AND NOT isnan(dropoff_latitude), false) THEN 'dropoff_latitude'
  ELSE 'dropoff_longitude' END AS reject_reason
FROM trip_records
WHERE NOT coalesce(pickup_latitude > 38 AND pickup_latitude < 43 AND NOT isnan(pickup_latitude)
  AND pickup_longitude > -75 AND pickup_longitude < -72 AND NOT isnan(pickup_longitude)
  AND dropoff_latitude > 36 AND dropoff_latitude < 44 AND NOT isnan(dropoff_latitude)
  AND dropoff_longitude > -76 AND dropoff_longitude < -71 AND NOT isnan(dropoff_longitude), false)
