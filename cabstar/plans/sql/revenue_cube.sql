, named AS (
    SELECT CAST(date_trunc('month', f.pickup_datetime) AS DATE) AS pickup_month, t.taxi_type_name, l.borough AS pickup_borough,
           p.payment_type_name,
           COALESCE(CAST(f.total_amount AS DECIMAL(18,2)), 0) AS revenue, COALESCE(CAST(f.tip_amount AS DECIMAL(18,2)), 0) AS tips
    FROM fact f
    LEFT JOIN (VALUES (1, 'Yellow'), (2, 'Green'), (-1, 'Unknown')) AS t(taxi_type_id, taxi_type_name)
           ON f.taxi_type_id = t.taxi_type_id
    LEFT JOIN location_members l ON f.pickup_location_id = l.location_id
    LEFT JOIN (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip'),
                      (-1, 'Unknown Payment Type')) AS p(payment_type, payment_type_name)
           ON f.payment_type = p.payment_type
)
SELECT concat_ws(',',
           CASE WHEN GROUPING(pickup_month) = 0 THEN 'pickup_month' END,
           CASE WHEN GROUPING(taxi_type_name) = 0 THEN 'taxi_type_name' END,
           CASE WHEN GROUPING(pickup_borough) = 0 THEN 'pickup_borough' END,
           CASE WHEN GROUPING(payment_type_name) = 0 THEN 'payment_type_name' END) AS grouped_by,
       pickup_month, taxi_type_name, pickup_borough, payment_type_name,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(tips) AS DECIMAL(18,2)) AS tips
FROM named
GROUP BY CUBE (pickup_month, taxi_type_name, pickup_borough, payment_type_name)
