SELECT location_id, borough, zone, service_zone FROM location_members
UNION ALL
SELECT DISTINCT id, NULL, NULL, NULL
FROM (SELECT pulocationid AS id FROM staged_yellow UNION ALL SELECT dolocationid FROM staged_yellow)
WHERE id IS NOT NULL AND id NOT IN (SELECT location_id FROM location_members)
