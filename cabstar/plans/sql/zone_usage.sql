, dim_location AS (
    SELECT location_id, borough, zone FROM location_members
    UNION ALL
    SELECT DISTINCT id, NULL, NULL
    FROM (SELECT pulocationid AS id FROM staged_yellow UNION ALL SELECT dolocationid FROM staged_yellow)
    WHERE id IS NOT NULL AND id NOT IN (SELECT location_id FROM location_members)
)
SELECT l.location_id, l.borough, l.zone,
       CAST((SELECT COUNT(*) FROM fact f WHERE f.pickup_location_id = l.location_id) AS BIGINT) AS pickups,
       CAST((SELECT COUNT(*) FROM fact f WHERE f.dropoff_location_id = l.location_id) AS BIGINT) AS dropoffs
FROM dim_location l
