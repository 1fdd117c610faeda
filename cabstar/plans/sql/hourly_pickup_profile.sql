SELECT taxi_type_id, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(COUNT(*) AS BIGINT) AS trips, AVG(fare_amount) AS mean_fare, AVG(trip_distance) AS mean_distance
FROM fact
GROUP BY 1, 2
