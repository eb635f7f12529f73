-- Nearest gazetteer place within half a mile of every cleaned pickup cell.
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
cells AS (
  SELECT CAST(round(CAST(pickup_longitude AS DECIMAL(18, 10)), 3) AS FLOAT) AS cell_lon,
         CAST(round(CAST(pickup_latitude AS DECIMAL(18, 10)), 3) AS FLOAT) AS cell_lat,
         count(*) AS n_trips
  FROM clean GROUP BY ALL
),
names AS (
WITH p AS (
  SELECT place_id,
         CASE WHEN json_valid(payload) THEN coalesce(json_type(payload, '$.address') = 'OBJECT', false) ELSE false END AS readable,
         CASE WHEN json_valid(payload) THEN
           CASE WHEN json_type(payload, '$.address') = 'OBJECT' THEN json_extract(payload, '$.address') END END AS a
  FROM gazetteer
)
SELECT place_id, readable,
  CASE WHEN json_exists(a, '$.commercial') THEN json_extract_string(a, '$.commercial')
       WHEN json_exists(a, '$.neighbourhood') THEN json_extract_string(a, '$.neighbourhood')
       WHEN json_exists(a, '$.suburb') THEN json_extract_string(a, '$.suburb')
       WHEN json_exists(a, '$.road') THEN json_extract_string(a, '$.road') END AS area,
  nullif(split_part(json_extract_string(a, '$.postcode'), ':', 1), '') AS postcode
FROM p
),
cand AS (
  SELECT c.cell_lon, c.cell_lat, g.place_id,
         6373.0 * 2 * atan2(sqrt(least(greatest(
    pow(sin(radians(g.lat::DOUBLE - c.cell_lat::DOUBLE) / 2), 2)
    + cos(radians(c.cell_lat::DOUBLE)) * cos(radians(g.lat::DOUBLE)) * pow(sin(radians(g.lon::DOUBLE - c.cell_lon::DOUBLE) / 2), 2), 0), 1)),
  sqrt(1 - least(greatest(
    pow(sin(radians(g.lat::DOUBLE - c.cell_lat::DOUBLE) / 2), 2)
    + cos(radians(c.cell_lat::DOUBLE)) * cos(radians(g.lat::DOUBLE)) * pow(sin(radians(g.lon::DOUBLE - c.cell_lon::DOUBLE) / 2), 2), 0), 1))) * 0.62137 AS d
  FROM cells c JOIN gazetteer g
    -- half a mile is under 0.008 degrees of latitude and, below 60 degrees north, 0.016 of longitude
    ON g.lat BETWEEN c.cell_lat - 0.01 AND c.cell_lat + 0.01
   AND g.lon BETWEEN c.cell_lon - 0.02 AND c.cell_lon + 0.02
),
best AS (
  SELECT cell_lon, cell_lat, arg_min(place_id, (d, place_id)) AS place_id, min(d) AS distance_miles
  FROM cand WHERE d <= 0.5 GROUP BY cell_lon, cell_lat
)
SELECT c.cell_lon, c.cell_lat, c.n_trips, b.place_id, n.area, n.postcode, b.distance_miles
FROM cells c LEFT JOIN best b USING (cell_lon, cell_lat) LEFT JOIN names n ON n.place_id = b.place_id
