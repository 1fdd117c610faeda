SELECT f.pickup_location_id, f.dropoff_location_id,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CAST(f.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       AVG((epoch_us(f.dropoff_datetime) - epoch_us(f.pickup_datetime)) / 6e7) AS mean_minutes,
       ANY_VALUE(p.borough) AS pickup_borough, ANY_VALUE(d.borough) AS dropoff_borough
FROM fact f
LEFT JOIN location_members p ON f.pickup_location_id = p.location_id
LEFT JOIN location_members d ON f.dropoff_location_id = d.location_id
GROUP BY 1, 2
