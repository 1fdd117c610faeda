SELECT f.taxi_type_id, c.is_weekend,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CAST(f.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(DISTINCT CAST(f.pickup_datetime AS DATE)) AS BIGINT) AS days,
       COUNT(*) / COUNT(DISTINCT CAST(f.pickup_datetime AS DATE)) AS trips_per_day
FROM fact f LEFT JOIN calendar c ON CAST(f.pickup_datetime AS DATE) = c.date
GROUP BY 1, 2
