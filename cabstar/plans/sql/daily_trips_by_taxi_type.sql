SELECT CAST(f.pickup_datetime AS DATE) AS pickup_date, f.taxi_type_id,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CAST(f.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       AVG(f.trip_distance) AS mean_distance,
       ANY_VALUE(c.day_of_week) AS day_of_week, ANY_VALUE(c.is_weekend) AS is_weekend
FROM fact f LEFT JOIN calendar c ON CAST(f.pickup_datetime AS DATE) = c.date
GROUP BY 1, 2
