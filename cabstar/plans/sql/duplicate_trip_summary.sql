, groups AS (
    SELECT taxi_type_id, COUNT(*) AS n
    FROM fact
    GROUP BY ALL
)
SELECT taxi_type_id,
       CAST(SUM(n) AS BIGINT) AS trips,
       CAST(COUNT(*) AS BIGINT) AS distinct_trips,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS extra_copies
FROM (
    SELECT vendor_id, taxi_type_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_location_id,
           dropoff_location_id, payment_type, fare_amount, extra, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, airport_fee, rate_code_id, store_and_fwd_flag, mta_tax, trip_type, ehail_fee,
           COUNT(*) AS n
    FROM fact
    GROUP BY ALL
)
GROUP BY taxi_type_id
