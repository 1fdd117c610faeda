, classified AS (
    SELECT 1 AS taxi_type_id, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dof, trip_distance, total_amount FROM staged_yellow
    UNION ALL
    SELECT 2, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, total_amount FROM staged_green
)
SELECT taxi_type_id,
       CASE WHEN pu IS NULL OR dof IS NULL THEN 'missing_time'
            WHEN NOT (pu < dof) THEN 'time_order'
            WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'distance'
            WHEN total_amount IS NULL OR total_amount < 0 THEN 'total'
            ELSE 'valid' END AS reason,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM classified
GROUP BY 1, 2
