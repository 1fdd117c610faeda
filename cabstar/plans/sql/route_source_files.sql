, named AS (
    SELECT file_id, trim(regexp_replace(url, '^.*/', ''), E' \t\n\r') AS file_name, target_table FROM source_files
)
SELECT CAST(file_id AS BIGINT) AS file_id, file_name, target_table,
       CASE WHEN contains(file_name, '.csv') THEN 'csv' WHEN contains(file_name, '.parquet') THEN 'parquet' ELSE 'unsupported' END AS format
FROM named
