SELECT trip_type,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(COUNT(ehail_fee) AS BIGINT) AS ehail_trips,
       CAST(SUM(CAST(ehail_fee AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS ehail_fees,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM fact
WHERE taxi_type_id = 2
GROUP BY 1
