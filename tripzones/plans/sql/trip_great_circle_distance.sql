-- Haversine miles (radius 6373 km, 0.62137 miles per km) of every cleaned trip.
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
SELECT pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, trip_distance,
  6373.0 * 2 * atan2(sqrt(least(greatest(
    pow(sin(radians(dropoff_latitude::DOUBLE - pickup_latitude::DOUBLE) / 2), 2)
    + cos(radians(pickup_latitude::DOUBLE)) * cos(radians(dropoff_latitude::DOUBLE)) * pow(sin(radians(dropoff_longitude::DOUBLE - pickup_longitude::DOUBLE) / 2), 2), 0), 1)),
  sqrt(1 - least(greatest(
    pow(sin(radians(dropoff_latitude::DOUBLE - pickup_latitude::DOUBLE) / 2), 2)
    + cos(radians(pickup_latitude::DOUBLE)) * cos(radians(dropoff_latitude::DOUBLE)) * pow(sin(radians(dropoff_longitude::DOUBLE - pickup_longitude::DOUBLE) / 2), 2), 0), 1))) * 0.62137 AS great_circle_miles
FROM clean
