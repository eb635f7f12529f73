-- Numeric column statistics per source file.
SELECT source_file, column_name, s.n AS n, s.mean AS mean, s.stddev AS stddev, s.min AS min, s.max AS max
FROM (UNPIVOT (SELECT source_file, {'n': count(passenger_count), 'mean': avg(CAST(passenger_count AS DOUBLE)), 'stddev': stddev_samp(CAST(passenger_count AS DOUBLE)), 'min': min(CAST(passenger_count AS DOUBLE)), 'max': max(CAST(passenger_count AS DOUBLE))} AS passenger_count, {'n': count(trip_distance), 'mean': avg(CAST(trip_distance AS DOUBLE)), 'stddev': stddev_samp(CAST(trip_distance AS DOUBLE)), 'min': min(CAST(trip_distance AS DOUBLE)), 'max': max(CAST(trip_distance AS DOUBLE))} AS trip_distance, {'n': count(pickup_longitude), 'mean': avg(CAST(pickup_longitude AS DOUBLE)), 'stddev': stddev_samp(CAST(pickup_longitude AS DOUBLE)), 'min': min(CAST(pickup_longitude AS DOUBLE)), 'max': max(CAST(pickup_longitude AS DOUBLE))} AS pickup_longitude, {'n': count(pickup_latitude), 'mean': avg(CAST(pickup_latitude AS DOUBLE)), 'stddev': stddev_samp(CAST(pickup_latitude AS DOUBLE)), 'min': min(CAST(pickup_latitude AS DOUBLE)), 'max': max(CAST(pickup_latitude AS DOUBLE))} AS pickup_latitude, {'n': count(dropoff_longitude), 'mean': avg(CAST(dropoff_longitude AS DOUBLE)), 'stddev': stddev_samp(CAST(dropoff_longitude AS DOUBLE)), 'min': min(CAST(dropoff_longitude AS DOUBLE)), 'max': max(CAST(dropoff_longitude AS DOUBLE))} AS dropoff_longitude, {'n': count(dropoff_latitude), 'mean': avg(CAST(dropoff_latitude AS DOUBLE)), 'stddev': stddev_samp(CAST(dropoff_latitude AS DOUBLE)), 'min': min(CAST(dropoff_latitude AS DOUBLE)), 'max': max(CAST(dropoff_latitude AS DOUBLE))} AS dropoff_latitude, {'n': count(fare_amount), 'mean': avg(CAST(fare_amount AS DOUBLE)), 'stddev': stddev_samp(CAST(fare_amount AS DOUBLE)), 'min': min(CAST(fare_amount AS DOUBLE)), 'max': max(CAST(fare_amount AS DOUBLE))} AS fare_amount, {'n': count(surcharge), 'mean': avg(CAST(surcharge AS DOUBLE)), 'stddev': stddev_samp(CAST(surcharge AS DOUBLE)), 'min': min(CAST(surcharge AS DOUBLE)), 'max': max(CAST(surcharge AS DOUBLE))} AS surcharge, {'n': count(mta_tax), 'mean': avg(CAST(mta_tax AS DOUBLE)), 'stddev': stddev_samp(CAST(mta_tax AS DOUBLE)), 'min': min(CAST(mta_tax AS DOUBLE)), 'max': max(CAST(mta_tax AS DOUBLE))} AS mta_tax, {'n': count(tip_amount), 'mean': avg(CAST(tip_amount AS DOUBLE)), 'stddev': stddev_samp(CAST(tip_amount AS DOUBLE)), 'min': min(CAST(tip_amount AS DOUBLE)), 'max': max(CAST(tip_amount AS DOUBLE))} AS tip_amount, {'n': count(tolls_amount), 'mean': avg(CAST(tolls_amount AS DOUBLE)), 'stddev': stddev_samp(CAST(tolls_amount AS DOUBLE)), 'min': min(CAST(tolls_amount AS DOUBLE)), 'max': max(CAST(tolls_amount AS DOUBLE))} AS tolls_amount, {'n': count(total_amount), 'mean': avg(CAST(total_amount AS DOUBLE)), 'stddev': stddev_samp(CAST(total_amount AS DOUBLE)), 'min': min(CAST(total_amount AS DOUBLE)), 'max': max(CAST(total_amount AS DOUBLE))} AS total_amount FROM trip_records GROUP BY source_file)
ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE s)
ORDER BY source_file, column_name
