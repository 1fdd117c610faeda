SELECT CAST(year(f.pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(f.pickup_datetime) AS INTEGER) AS pickup_month,
       v.vendor_name,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CAST(f.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(CAST(f.tip_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS tips
FROM fact f
LEFT JOIN (VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc'), (-1, 'Unknown Vendor')) AS v(vendor_id, vendor_name)
       ON f.vendor_id = v.vendor_id
GROUP BY 1, 2, 3
