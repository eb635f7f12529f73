-- Smallest value v with at least p * n values <= v, per raw coordinate column and p.
WITH v AS (
SELECT 'pickup_longitude' AS column_name, CAST(pickup_longitude AS DOUBLE) AS v FROM trip_records WHERE pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
UNION ALL
SELECT 'pickup_latitude' AS column_name, CAST(pickup_latitude AS DOUBLE) AS v FROM trip_records WHERE pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude)
UNION ALL
SELECT 'dropoff_longitude' AS column_name, CAST(dropoff_longitude AS DOUBLE) AS v FROM trip_records WHERE dropoff_longitude IS NOT NULL AND NOT isnan(dropoff_longitude)
UNION ALL
SELECT 'dropoff_latitude' AS column_name, CAST(dropoff_latitude AS DOUBLE) AS v FROM trip_records WHERE dropoff_latitude IS NOT NULL AND NOT isnan(dropoff_latitude)
),
cnt AS (SELECT column_name, v, count(*) AS k FROM v GROUP BY ALL),
cum AS (SELECT column_name, v, sum(k) OVER (PARTITION BY column_name ORDER BY v) AS le,
               sum(k) OVER (PARTITION BY column_name) AS n FROM cnt),
probs AS (SELECT unnest([0.25, 0.5, 0.75]) AS probability),
cols AS (SELECT unnest(['pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude']) AS column_name)
SELECT cols.column_name, probs.probability,
       coalesce((SELECT max(n) FROM cum WHERE cum.column_name = cols.column_name), 0) AS n,
       (SELECT min(v) FROM cum WHERE cum.column_name = cols.column_name AND le >= probs.probability * n) AS value
FROM cols, probs
