-- Each trip of `trips` once, with the first of its source files; adding 0 turns -0 into 0.
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance + 0 AS trip_distance,
       pickup_longitude + 0 AS pickup_longitude, pickup_latitude + 0 AS pickup_latitude, rate_code, store_and_fwd_flag,
       dropoff_longitude + 0 AS dropoff_longitude, dropoff_latitude + 0 AS dropoff_latitude, payment_type,
       fare_amount + 0 AS fare_amount, surcharge + 0 AS surcharge, mta_tax + 0 AS mta_tax, tip_amount + 0 AS tip_amount,
       tolls_amount + 0 AS tolls_amount, total_amount + 0 AS total_amount, min(source_file) AS source_file,
       strftime(pickup_datetime, '%Y-%m') AS pickup_month
FROM trips
GROUP BY ALL
