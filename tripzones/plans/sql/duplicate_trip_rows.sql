-- Groups of identical rows with more than one member.
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, rate_code, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount, source_file, count(*) AS n_copies FROM trip_records GROUP BY ALL HAVING count(*) > 1
