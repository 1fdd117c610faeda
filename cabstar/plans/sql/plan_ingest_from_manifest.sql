, files AS (
    SELECT target_table,
           CASE WHEN contains(trim(regexp_replace(url, '^.*/', ''), E' \t\n\r'), '.csv') THEN 'csv'
                WHEN contains(trim(regexp_replace(url, '^.*/', ''), E' \t\n\r'), '.parquet') THEN 'parquet'
                ELSE 'unsupported' END AS format,
           trim(url, E' \t\n\r') AS file,
           COUNT(*) AS listed,
           MAX(size_bytes) AS size_bytes
    FROM source_files
    GROUP BY 1, 2, 3
)
SELECT target_table, format, CAST(COUNT(*) AS BIGINT) AS files, CAST(SUM(listed) AS BIGINT) AS listed_rows,
       CAST(SUM(size_bytes) AS BIGINT) AS bytes
FROM files
GROUP BY 1, 2
