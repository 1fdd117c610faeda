, sourced AS (
    SELECT 'yellow_tripdata' AS source_table, 1 AS taxi_type_id, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dof,
           *, CAST(NULL AS INTEGER) AS trip_type, CAST(NULL AS DOUBLE) AS ehail_fee
    FROM staged_yellow_typed
    UNION ALL BY NAME
    SELECT 'yellow_tripdata_text' AS source_table, 1 AS taxi_type_id, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dof,
           *, CAST(NULL AS INTEGER) AS trip_type, CAST(NULL AS DOUBLE) AS ehail_fee
    FROM staged_yellow_text
    UNION ALL BY NAME
    SELECT 'green_tripdata' AS source_table, 2 AS taxi_type_id, lpep_pickup_datetime AS pu, lpep_dropoff_datetime AS dof,
           * EXCLUDE (ehail_fee, trip_type, airport_fee), trip_type, CAST(ehail_fee AS DOUBLE) AS ehail_fee,
           CAST(NULL AS DOUBLE) AS airport_fee
    FROM staged_green
),
classified AS (
    SELECT *,
           CASE WHEN pu IS NULL OR dof IS NULL THEN 'missing_time'
                WHEN NOT (pu < dof) THEN 'time_order'
                WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'distance'
                WHEN total_amount IS NULL OR total_amount < 0 THEN 'total'
                ELSE 'valid' END AS reason
    FROM sourced
)
SELECT source_table, reason,
       COALESCE(vendorid, -1) AS vendor_id,
       taxi_type_id,
       pu AS pickup_datetime,
       dof AS dropoff_datetime,
       passenger_count,
       trip_distance,
       COALESCE(pulocationid, -1) AS pickup_location_id,
       COALESCE(dolocationid, -1) AS dropoff_location_id,
       COALESCE(payment_type, -1) AS payment_type,
       fare_amount,
       extra,
       tip_amount,
       tolls_amount,
       improvement_surcharge,
       total_amount,
       congestion_surcharge,
       airport_fee,
       COALESCE(CAST(round_even(ratecodeid, 0) AS INTEGER), -1) AS rate_code_id,
       COALESCE(store_and_fwd_flag = 'Y', false) AS store_and_fwd_flag,
       mta_tax,
       trip_type,
       ehail_fee
FROM classified
WHERE reason <> 'valid'
