, codes AS (
    SELECT 'yellow' AS feed, 'vendor' AS code_name, vendorid AS code FROM staged_yellow
    UNION ALL SELECT 'yellow', 'rate_code', CAST(round_even(ratecodeid, 0) AS INTEGER) FROM staged_yellow
    UNION ALL SELECT 'yellow', 'payment_type', payment_type FROM staged_yellow
    UNION ALL SELECT 'yellow', 'pickup_location', pulocationid FROM staged_yellow
    UNION ALL SELECT 'yellow', 'dropoff_location', dolocationid FROM staged_yellow
    UNION ALL SELECT 'green', 'vendor', vendorid FROM staged_green
    UNION ALL SELECT 'green', 'rate_code', CAST(round_even(ratecodeid, 0) AS INTEGER) FROM staged_green
    UNION ALL SELECT 'green', 'payment_type', payment_type FROM staged_green
    UNION ALL SELECT 'green', 'pickup_location', pulocationid FROM staged_green
    UNION ALL SELECT 'green', 'dropoff_location', dolocationid FROM staged_green
)
SELECT feed, code_name, code, CAST(COUNT(*) AS BIGINT) AS rows,
       CASE WHEN code IS NULL THEN NULL
            WHEN code_name = 'vendor' THEN code IN (1, 2)
            WHEN code_name IN ('payment_type', 'rate_code') THEN code BETWEEN 1 AND 6
            ELSE code IN (SELECT locationid FROM staged_lookup) END AS in_dimension
FROM codes
GROUP BY 1, 2, 3
