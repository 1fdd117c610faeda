, cells AS (
    UNPIVOT (SELECT * FROM yellow_tripdata_text) ON COLUMNS(*) INTO NAME column_name VALUE spelling
)
SELECT column_name, spelling, CAST(COUNT(*) AS BIGINT) AS rows
FROM cells
WHERE spelling IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan')
GROUP BY 1, 2
