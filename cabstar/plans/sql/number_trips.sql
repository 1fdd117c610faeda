, per_type AS (SELECT taxi_type_id, COUNT(*) AS trips FROM fact GROUP BY 1)
SELECT taxi_type_id, CAST(trips AS BIGINT) AS trips,
       CAST(SUM(trips) OVER (ORDER BY taxi_type_id) - trips + 1 AS BIGINT) AS first_trip_id,
       CAST(SUM(trips) OVER (ORDER BY taxi_type_id) AS BIGINT) AS last_trip_id
FROM per_type
