, trips AS (
    SELECT f.pickup_location_id AS p, f.dropoff_location_id AS d, date_trunc('hour', f.pickup_datetime) AS hour,
           CAST(date_trunc('day', f.pickup_datetime) AS TIMESTAMP) AS day, CAST(date_trunc('month', f.pickup_datetime) AS TIMESTAMP) AS month,
           a.borough AS pb, b.borough AS db
    FROM (SELECT DISTINCT * FROM fact) f
    LEFT JOIN location_members a ON a.location_id = f.pickup_location_id
    LEFT JOIN location_members b ON b.location_id = f.dropoff_location_id
), one AS (
    SELECT *, COUNT(*) OVER (PARTITION BY p, d, hour) AS n1 FROM trips
), two AS (
    SELECT *, COUNT(*) OVER (PARTITION BY p, d, day) AS n2 FROM one WHERE n1 < 10
), three AS (
    SELECT *, COUNT(*) OVER (PARTITION BY pb, db, day) AS n3 FROM two WHERE n2 < 10
), four AS (
    SELECT *, COUNT(*) OVER (PARTITION BY pb, db, month) AS n4 FROM three WHERE n3 < 10
)
SELECT DISTINCT 1 AS level, p AS pickup_location_id, d AS dropoff_location_id, CAST(NULL AS VARCHAR) AS pickup_borough,
       CAST(NULL AS VARCHAR) AS dropoff_borough, hour AS starts_at, n1 AS trips
FROM one WHERE n1 >= 10
UNION ALL SELECT DISTINCT 2, p, d, NULL, NULL, day, n2 FROM two WHERE n2 >= 10
UNION ALL SELECT DISTINCT 3, NULL, NULL, pb, db, day, n3 FROM three WHERE n3 >= 10
UNION ALL SELECT DISTINCT 4, NULL, NULL, pb, db, month, n4 FROM four WHERE n4 >= 10
