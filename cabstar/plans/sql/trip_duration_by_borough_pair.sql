SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough,
       CAST(COUNT(*) AS BIGINT) AS trips,
       AVG((epoch_us(f.dropoff_datetime) - epoch_us(f.pickup_datetime)) / 6e7) AS mean_minutes,
       AVG(f.trip_distance) AS mean_distance
FROM fact f
LEFT JOIN location_members p ON f.pickup_location_id = p.location_id
LEFT JOIN location_members d ON f.dropoff_location_id = d.location_id
GROUP BY 1, 2
