-- Rows that arrived in the file of a later month than their pickup.
WITH _x AS (SELECT 1), l AS (
  SELECT *, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
         nullif(regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.csv$', 1), '') AS file_month
  FROM trip_records
)
SELECT source_file, pickup_month,
  CAST((CAST(substr(file_month, 1, 4) AS INT) * 12 + CAST(substr(file_month, 6, 2) AS INT))
     - (CAST(substr(pickup_month, 1, 4) AS INT) * 12 + CAST(substr(pickup_month, 6, 2) AS INT)) AS INT) AS months_late,
  count(*) AS n_rows
FROM l WHERE pickup_month < file_month
GROUP BY source_file, pickup_month, file_month ORDER BY source_file, pickup_month
