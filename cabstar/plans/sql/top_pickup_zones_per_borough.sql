SELECT borough, CAST(rank AS INTEGER) AS rank, location_id, zone, trips
FROM (
    SELECT l.borough, l.location_id, l.zone, CAST(COUNT(*) AS BIGINT) AS trips,
           row_number() OVER (PARTITION BY l.borough ORDER BY COUNT(*) DESC, l.location_id) AS rank
    FROM fact f JOIN location_members l ON f.pickup_location_id = l.location_id
    WHERE l.borough IS NOT NULL
    GROUP BY l.borough, l.location_id, l.zone
)
WHERE rank <= 5
