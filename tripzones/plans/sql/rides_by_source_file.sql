-- Rows, cleaned rows and late rows per source file.
WITH _x AS (SELECT 1), l AS (
  SELECT *, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
         nullif(regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.csv$', 1), '') AS file_month
  FROM trip_records
)
SELECT source_file, count(*) AS n_rows,
  count(*) FILTER (WHERE pickup_latitude > 38 AND pickup_latitude < 43 AND NOT isnan(pickup_latitude)
    AND pickup_longitude > -75 AND pickup_longitude < -72 AND NOT isnan(pickup_longitude)
    AND dropoff_latitude > 36 AND dropoff_latitude < 44 AND NOT isnan(dropoff_latitude)
    AND dropoff_longitude > -76 AND dropoff_longitude < -71 AND NOT isnan(dropoff_longitude)) AS n_clean,
  count(*) FILTER (WHERE pickup_month < file_month) AS n_late
FROM l GROUP BY source_file ORDER BY source_file NULLS FIRST
