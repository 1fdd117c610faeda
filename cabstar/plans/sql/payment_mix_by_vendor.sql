SELECT vendor_name, payment_type_name, trips, trips / SUM(trips) OVER (PARTITION BY vendor_name) AS share, revenue
FROM (
    SELECT v.vendor_name, p.payment_type_name,
           CAST(COUNT(*) AS BIGINT) AS trips,
           CAST(SUM(CAST(f.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
    FROM fact f
    LEFT JOIN (VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc'), (-1, 'Unknown Vendor')) AS v(vendor_id, vendor_name)
           ON f.vendor_id = v.vendor_id
    LEFT JOIN (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip'),
                      (-1, 'Unknown Payment Type')) AS p(payment_type_id, payment_type_name)
           ON f.payment_type = p.payment_type_id
    GROUP BY 1, 2
)
