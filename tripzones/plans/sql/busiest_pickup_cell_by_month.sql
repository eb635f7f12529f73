-- Busiest pickup cell of each pickup month and its share of the month's trips.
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
),
c AS (
  SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month,
         CAST(round(CAST(pickup_longitude AS DECIMAL(18, 10)), 3) AS FLOAT) AS cell_lon,
         CAST(round(CAST(pickup_latitude AS DECIMAL(18, 10)), 3) AS FLOAT) AS cell_lat,
         count(*) AS n_trips
  FROM clean WHERE pickup_datetime IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_month ORDER BY n_trips DESC, cell_lon, cell_lat) AS rn,
         sum(n_trips) OVER (PARTITION BY pickup_month) AS month_trips
  FROM c
)
SELECT pickup_month, cell_lon, cell_lat, n_trips, CAST(month_trips AS BIGINT) AS month_trips,
       n_trips / month_trips AS share
FROM r WHERE rn = 1 ORDER BY pickup_month
