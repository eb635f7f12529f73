-- Mean duration per pickup hour.
WITH clean AS (
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       pickup_longitude, pickup_latitude, rate_code, coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
       dropoff_longitude, dropoff_latitude, payment_type, fare_amount, surcharge, mta_tax, tip_amount,
       tolls_amount, total_amount, source_file
FROM trip_records
WHERE pickup_latitude > 38 AND pickup_latitude < 43 AND NOT isnan(pickup_latitude)
  AND pickup_longitude > -75 AND pickup_longitude < -72 AND NOT isnan(pickup_longitude)
  AND dropoff_latitude > 36 AND dropoff_latitude < 44 AND NOT isnan(dropoff_latitude)
  AND dropoff_longitude > -76 AND dropoff_longitude < -71 AND NOT isnan(dropoff_longitude)
)
, f AS (
  SELECT *, CAST(isodow(pickup_datetime) AS INT) AS dow,
         CAST(hour(pickup_datetime) AS INT) AS hour,
         CAST(pickup_datetime AS DATE) AS pickup_date,
         CAST((epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime))) / 60.0 AS FLOAT) AS duration_min,
         CAST(total_amount - tip_amount AS FLOAT) AS cost,
         ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][isodow(pickup_datetime)] AS day_name
  FROM clean
)
SELECT hour, avg(CAST(duration_min AS DOUBLE)) AS avg_duration_min FROM f GROUP BY hour ORDER BY avg_duration_min DESC NULLS LAST, hour NULLS FIRST
