SELECT p.payment_type_name,
       CAST(COUNT(*) AS BIGINT) AS trips,
       SUM(f.tip_amount) AS tips,
       SUM(f.fare_amount) AS fares,
       SUM(f.tip_amount) FILTER (WHERE f.fare_amount > 0) / SUM(f.fare_amount) FILTER (WHERE f.fare_amount > 0) AS tip_rate
FROM fact f
LEFT JOIN (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip'),
                  (-1, 'Unknown Payment Type')) AS p(payment_type_id, payment_type_name)
       ON f.payment_type = p.payment_type_id
GROUP BY 1
