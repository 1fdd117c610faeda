SELECT f.pickup_location_id, d.borough AS dropoff_borough,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CAST(f.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       SUM(COALESCE(f.airport_fee, 0)) AS airport_fees
FROM fact f
JOIN location_members p ON f.pickup_location_id = p.location_id AND p.service_zone = 'Airports'
LEFT JOIN location_members d ON f.dropoff_location_id = d.location_id
GROUP BY 1, 2
