-- Trips beyond one and a half times the distance between the quartiles of their route.
WITH timed AS (
    SELECT pickup_datetime, dropoff_datetime, pickup_area, dropoff_area,
           floor(epoch(dropoff_datetime))::BIGINT - floor(epoch(pickup_datetime))::BIGINT AS duration_s
    FROM enriched_trips
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
), quartiles AS (
    SELECT pickup_area, dropoff_area, quantile_disc(duration_s, 0.25) AS q1, quantile_disc(duration_s, 0.75) AS q3
    FROM timed
    GROUP BY ALL
)
SELECT t.*, q1 - 1.5 * (q3 - q1) AS low_s, q3 + 1.5 * (q3 - q1) AS high_s
FROM timed t JOIN quartiles q
  ON t.pickup_area IS NOT DISTINCT FROM q.pickup_area AND t.dropoff_area IS NOT DISTINCT FROM q.dropoff_area
WHERE duration_s < low_s OR duration_s > high_s
