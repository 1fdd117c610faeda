, sourced AS (
    SELECT 'yellow_tripdata' AS source_table, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dof, trip_distance, total_amount
    FROM staged_yellow_typed
    UNION ALL
    SELECT 'yellow_tripdata_text', tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount
    FROM staged_yellow_text
    UNION ALL
    SELECT 'green_tripdata', lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, total_amount
    FROM staged_green
)
SELECT source_table, strftime(pu, '%Y-%m') AS pickup_month,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE pu IS NOT NULL AND dof IS NOT NULL AND pu < dof
                                AND trip_distance >= 0 AND total_amount >= 0) AS BIGINT) AS valid_rows
FROM sourced
GROUP BY 1, 2
