-- `ends` holds both ends of every trip: zone, area, time, and 1 for an arrival or -1 for a departure.
SELECT zone, date_trunc('hour', time) AS hour_start, any_value(area) AS area,
       count(*) FILTER (way = -1) AS n_left, count(*) FILTER (way = 1) AS n_arrived,
       sum(sum(way)) OVER (PARTITION BY zone ORDER BY date_trunc('hour', time)) AS balance
FROM ends
WHERE time IS NOT NULL
GROUP BY zone, hour_start
