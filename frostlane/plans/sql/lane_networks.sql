WITH RECURSIVE lanes AS (
    SELECT DISTINCT origin_location_id AS a, destination_location_id AS b FROM shipments
    WHERE a IN (SELECT location_id FROM locations) AND b IN (SELECT location_id FROM locations)
), links AS (
    SELECT a, b FROM lanes UNION ALL SELECT b, a FROM lanes
), reached(location_id, start) AS (
    SELECT location_id, location_id FROM locations
    UNION
    SELECT b, start FROM reached JOIN links ON a = location_id WHERE start < b
)
SELECT location_id, min(start) AS network_id,
       count(*) OVER (PARTITION BY min(start)) AS network_size
FROM reached GROUP BY location_id
