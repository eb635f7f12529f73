-- The quality report over the cleaned trips.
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
SELECT 'vendor_id' AS column_name, count(vendor_id) AS n, avg(CASE WHEN regexp_full_match(trim(vendor_id), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(vendor_id) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(vendor_id), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(vendor_id) AS DOUBLE) END) AS stddev, min(vendor_id) AS min, max(vendor_id) AS max FROM clean
UNION ALL
SELECT 'passenger_count' AS column_name, count(passenger_count) AS n, avg(CAST(passenger_count AS DOUBLE)) AS mean, stddev_samp(CAST(passenger_count AS DOUBLE)) AS stddev, replace(CAST(min(passenger_count) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(passenger_count) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
UNION ALL
SELECT 'trip_distance' AS column_name, count(trip_distance) AS n, avg(CAST(trip_distance AS DOUBLE)) AS mean, stddev_samp(CAST(trip_distance AS DOUBLE)) AS stddev, replace(CAST(min(trip_distance) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(trip_distance) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
UNION ALL
SELECT 'pickup_longitude' AS column_name, count(pickup_longitude) AS n, avg(CAST(pickup_longitude AS DOUBLE)) AS mean, stddev_samp(CAST(pickup_longitude AS DOUBLE)) AS stddev, replace(CAST(min(pickup_longitude) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(pickup_longitude) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
UNION ALL
SELECT 'pickup_latitude' AS column_name, count(pickup_latitude) AS n, avg(CAST(pickup_latitude AS DOUBLE)) AS mean, stddev_samp(CAST(pickup_latitude AS DOUBLE)) AS stddev, replace(CAST(min(pickup_latitude) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(pickup_latitude) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
UNION ALL
SELECT 'rate_code' AS column_name, count(rate_code) AS n, avg(CASE WHEN regexp_full_match(trim(rate_code), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(rate_code) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(rate_code), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(rate_code) AS DOUBLE) END) AS stddev, min(rate_code) AS min, max(rate_code) AS max FROM clean
UNION ALL
SELECT 'store_and_fwd_flag' AS column_name, count(store_and_fwd_flag) AS n, avg(CASE WHEN regexp_full_match(trim(store_and_fwd_flag), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(store_and_fwd_flag) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(store_and_fwd_flag), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(store_and_fwd_flag) AS DOUBLE) END) AS stddev, min(store_and_fwd_flag) AS min, max(store_and_fwd_flag) AS max FROM clean
UNION ALL
SELECT 'dropoff_longitude' AS column_name, count(dropoff_longitude) AS n, avg(CAST(dropoff_longitude AS DOUBLE)) AS mean, stddev_samp(CAST(dropoff_longitude AS DOUBLE)) AS stddev, replace(CAST(min(dropoff_longitude) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(dropoff_longitude) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
UNION ALL
SELECT 'dropoff_latitude' AS column_name, count(dropoff_latitude) AS n, avg(CAST(dropoff_latitude AS DOUBLE)) AS mean, stddev_samp(CAST(dropoff_latitude AS DOUBLE)) AS stddev, replace(CAST(min(dropoff_latitude) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(dropoff_latitude) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
UNION ALL
SELECT 'payment_type' AS column_name, count(payment_type) AS n, avg(CASE WHEN regexp_full_match(trim(payment_type), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(payment_type) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(payment_type), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(payment_type) AS DOUBLE) END) AS stddev, min(payment_type) AS min, max(payment_type) AS max FROM clean
UNION ALL
SELECT 'fare_amount' AS column_name, count(fare_amount) AS n, avg(CAST(fare_amount AS DOUBLE)) AS mean, stddev_samp(CAST(fare_amount AS DOUBLE)) AS stddev, replace(CAST(min(fare_amount) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(fare_amount) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
UNION ALL
SELECT 'surcharge' AS column_name, count(surcharge) AS n, avg(CAST(surcharge AS DOUBLE)) AS mean, stddev_samp(CAST(surcharge AS DOUBLE)) AS stddev, replace(CAST(min(surcharge) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(surcharge) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
UNION ALL
SELECT 'mta_tax' AS column_name, count(mta_tax) AS n, avg(CAST(mta_tax AS DOUBLE)) AS mean, stddev_samp(CAST(mta_tax AS DOUBLE)) AS stddev, replace(CAST(min(mta_tax) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(mta_tax) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
UNION ALL
SELECT 'tip_amount' AS column_name, count(tip_amount) AS n, avg(CAST(tip_amount AS DOUBLE)) AS mean, stddev_samp(CAST(tip_amount AS DOUBLE)) AS stddev, replace(CAST(min(tip_amount) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(tip_amount) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
UNION ALL
SELECT 'tolls_amount' AS column_name, count(tolls_amount) AS n, avg(CAST(tolls_amount AS DOUBLE)) AS mean, stddev_samp(CAST(tolls_amount AS DOUBLE)) AS stddev, replace(CAST(min(tolls_amount) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(tolls_amount) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
UNION ALL
SELECT 'total_amount' AS column_name, count(total_amount) AS n, avg(CAST(total_amount AS DOUBLE)) AS mean, stddev_samp(CAST(total_amount AS DOUBLE)) AS stddev, replace(CAST(min(total_amount) AS VARCHAR), 'nan', 'NaN') AS min, replace(CAST(max(total_amount) AS VARCHAR), 'nan', 'NaN') AS max FROM clean
