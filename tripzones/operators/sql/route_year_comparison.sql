-- Routes by month in `new_trips`, beside `enriched_trips` of the same month one year before.
WITH new AS (
    SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, pickup_area, dropoff_area, count(*) AS n,
           avg(duration_min::DOUBLE) AS minutes, avg(fare_amount::DOUBLE) AS fare
    FROM new_trips
    WHERE (pickup_area = dropoff_area) IS NOT TRUE AND pickup_datetime IS NOT NULL
    GROUP BY ALL
), before AS (
    SELECT strftime(pickup_datetime + INTERVAL 1 YEAR, '%Y-%m') AS pickup_month, pickup_area, dropoff_area, count(*) AS n,
           avg(duration_min::DOUBLE) AS minutes, avg(fare_amount::DOUBLE) AS fare
    FROM enriched_trips
    WHERE (pickup_area = dropoff_area) IS NOT TRUE
      AND strftime(pickup_datetime + INTERVAL 1 YEAR, '%Y-%m') IN (SELECT strftime(pickup_datetime, '%Y-%m') FROM new_trips)
    GROUP BY ALL
)
SELECT coalesce(new.pickup_month, before.pickup_month) AS pickup_month,
       CASE WHEN new.n IS NULL THEN before.pickup_area ELSE new.pickup_area END AS pickup_area,
       CASE WHEN new.n IS NULL THEN before.dropoff_area ELSE new.dropoff_area END AS dropoff_area,
       coalesce(new.n, 0) AS n_trips, coalesce(before.n, 0) AS n_before, new.minutes AS avg_duration_min,
       before.minutes AS avg_duration_before, new.fare AS avg_fare, before.fare AS avg_fare_before
FROM new FULL JOIN before
  ON new.pickup_month = before.pickup_month AND new.pickup_area IS NOT DISTINCT FROM before.pickup_area
 AND new.dropoff_area IS NOT DISTINCT FROM before.dropoff_area
