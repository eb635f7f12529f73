-- Rows failing each quality check.
WITH _x AS (SELECT 1), l AS (
  SELECT *, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
         nullif(regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.csv$', 1), '') AS file_month
  FROM trip_records
)
, c AS (
  SELECT count(*) AS n_total,
    count(*) FILTER (WHERE NOT coalesce(pickup_latitude > 38 AND pickup_latitude < 43 AND NOT isnan(pickup_latitude)
      AND pickup_longitude > -75 AND pickup_longitude < -72 AND NOT isnan(pickup_longitude)
      AND dropoff_latitude > 36 AND dropoff_latitude < 44 AND NOT isnan(dropoff_latitude)
      AND dropoff_longitude > -76 AND dropoff_longitude < -71 AND NOT isnan(dropoff_longitude), false)) AS outside_box,
    count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup_time,
    count(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_dropoff_time,
    count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS negative_duration,
    count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS null_flag,
    count(*) FILTER (WHERE trim(store_and_fwd_flag) = '') AS blank_flag,
    count(*) FILTER (WHERE tip_amount IS NULL) AS null_tip,
    count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
    count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
    count(*) FILTER (WHERE pickup_month < file_month) AS late_row
  FROM l
), d AS (
  SELECT coalesce(sum(n - 1), 0) AS repeated_row FROM (SELECT count(*) AS n FROM trip_records GROUP BY vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, rate_code, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount, source_file)
)
SELECT check_name, CAST(n_rows AS BIGINT) AS n_rows, n_total FROM (
  SELECT 'outside_box' AS check_name, outside_box AS n_rows, n_total FROM c UNION ALL
  SELECT 'null_pickup_time', null_pickup_time, n_total FROM c UNION ALL
  SELECT 'null_dropoff_time', null_dropoff_time, n_total FROM c UNION ALL
  SELECT 'negative_duration', negative_duration, n_total FROM c UNION ALL
  SELECT 'null_flag', null_flag, n_total FROM c UNION ALL
  SELECT 'blank_flag', blank_flag, n_total FROM c UNION ALL
  SELECT 'null_tip', null_tip, n_total FROM c UNION ALL
  SELECT 'negative_fare', negative_fare, n_total FROM c UNION ALL
  SELECT 'zero_distance', zero_distance, n_total FROM c UNION ALL
  SELECT 'repeated_row', (SELECT repeated_row FROM d), n_total FROM c UNION ALL
  SELECT 'late_row', late_row, n_total FROM c
)
