-- `clean_trips` holds cleaned trips. Every pair of trips is compared.
WITH trips AS (
    SELECT DISTINCT pickup_datetime AS t, pickup_latitude::DOUBLE AS a, pickup_longitude::DOUBLE AS b,
           dropoff_latitude::DOUBLE AS c, dropoff_longitude::DOUBLE AS d
    FROM clean_trips WHERE pickup_datetime IS NOT NULL
), numbered AS (SELECT *, row_number() OVER () AS id FROM trips),
fitting AS (
    SELECT DISTINCT x.id
    FROM numbered x JOIN numbered y ON x.id <> y.id AND y.t BETWEEN x.t - INTERVAL 10 MINUTE AND x.t + INTERVAL 10 MINUTE
    WHERE 2 * 6373.0 * 0.62137 * asin(sqrt(sin(radians(x.a - y.a) / 2) ^ 2 + cos(radians(x.a)) * cos(radians(y.a)) * sin(radians(x.b - y.b) / 2) ^ 2)) <= 0.5
      AND 2 * 6373.0 * 0.62137 * asin(sqrt(sin(radians(x.c - y.c) / 2) ^ 2 + cos(radians(x.c)) * cos(radians(y.c)) * sin(radians(x.d - y.d) / 2) ^ 2)) <= 0.5
)
SELECT hour(t)::INT AS hour, count(*) AS n_trips, count(f.id) AS n_shareable, count(f.id) / count(*) AS share
FROM numbered n LEFT JOIN fitting f USING (id) GROUP BY ALL
