SELECT t.taxi_type_name, l.borough AS pickup_borough,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CAST(f.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM fact f
LEFT JOIN (VALUES (1, 'Yellow'), (2, 'Green'), (-1, 'Unknown')) AS t(taxi_type_id, taxi_type_name)
       ON f.taxi_type_id = t.taxi_type_id
LEFT JOIN location_members l ON f.pickup_location_id = l.location_id
GROUP BY 1, 2
