, checked AS (
    SELECT taxi_type_id,
           CAST(total_amount AS DECIMAL(18,2)) AS total,
           CAST(fare_amount AS DECIMAL(18,2)) + CAST(extra AS DECIMAL(18,2)) + CAST(mta_tax AS DECIMAL(18,2))
             + CAST(tip_amount AS DECIMAL(18,2)) + CAST(tolls_amount AS DECIMAL(18,2))
             + CAST(improvement_surcharge AS DECIMAL(18,2))
             + COALESCE(CAST(congestion_surcharge AS DECIMAL(18,2)), 0)
             + COALESCE(CAST(airport_fee AS DECIMAL(18,2)), 0)
             + COALESCE(CAST(ehail_fee AS DECIMAL(18,2)), 0) AS charges
    FROM fact
)
SELECT taxi_type_id,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(COUNT(*) FILTER (WHERE total IS NOT NULL AND charges IS NOT NULL AND total = charges) AS BIGINT) AS balanced,
       CAST(COUNT(*) FILTER (WHERE total IS NOT NULL AND charges IS NOT NULL AND total <> charges) AS BIGINT) AS unbalanced,
       CAST(COUNT(*) FILTER (WHERE total IS NULL OR charges IS NULL) AS BIGINT) AS unchecked,
       CAST(COALESCE(SUM(abs(total - charges)), 0) AS DECIMAL(18,2)) AS imbalance
FROM checked
GROUP BY 1
