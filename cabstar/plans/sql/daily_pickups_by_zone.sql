SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pickup_location_id,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM fact
GROUP BY 1, 2
