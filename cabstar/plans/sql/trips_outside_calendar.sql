SELECT f.taxi_type_id, CAST(year(f.pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CAST(f.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM calendar c WHERE c.date = CAST(f.pickup_datetime AS DATE))
GROUP BY 1, 2
