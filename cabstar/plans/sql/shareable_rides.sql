, departures AS (
    SELECT pickup_location_id, dropoff_location_id, pickup_datetime,
           pickup_datetime - LAG(pickup_datetime) OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_datetime) AS gap
    FROM (SELECT DISTINCT * FROM fact)
    WHERE pickup_location_id <> -1 AND dropoff_location_id <> -1
), runs AS (
    SELECT pickup_location_id, dropoff_location_id,
           SUM(CASE WHEN gap <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END)
               OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_datetime, gap DESC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run
    FROM departures
), sizes AS (
    SELECT pickup_location_id, dropoff_location_id, run, COUNT(*) AS trips FROM runs GROUP BY ALL
)
SELECT pickup_location_id, dropoff_location_id, CAST(SUM(trips) AS BIGINT) AS trips, CAST(SUM(trips // 2) AS BIGINT) AS rides_saved
FROM sizes
GROUP BY ALL
