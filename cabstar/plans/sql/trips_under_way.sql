, spans AS (
    SELECT taxi_type_id,
           time_bucket(INTERVAL 15 MINUTE, pickup_datetime + INTERVAL 15 MINUTE - INTERVAL 1 MICROSECOND) AS first_mark,
           dropoff_datetime
    FROM fact
), marks AS (
    SELECT taxi_type_id, UNNEST(range(first_mark, dropoff_datetime, INTERVAL 15 MINUTE)) AS marked_at
    FROM spans
)
SELECT marked_at, taxi_type_id, CAST(COUNT(*) AS BIGINT) AS trips
FROM marks
GROUP BY ALL
