WITH trips AS (
    SELECT actual_pickup_at AS starts, actual_delivery_at AS ends FROM shipments WHERE ends > starts
), days AS (
    SELECT starts::DATE AS operating_date FROM trips UNION SELECT ends::DATE FROM trips
), moments AS (
    SELECT starts AS moment FROM trips UNION SELECT operating_date::TIMESTAMPTZ FROM days
), levels AS (
    SELECT moment, count(starts) AS loads
    FROM moments LEFT JOIN trips ON starts <= moment AND moment < ends GROUP BY moment
)
SELECT operating_date,
       (SELECT count(*) FROM trips WHERE starts::DATE = operating_date) AS pickups,
       (SELECT count(*) FROM trips WHERE ends::DATE = operating_date) AS deliveries,
       (SELECT max(loads) FROM levels WHERE moment::DATE = operating_date) AS peak_loads_on_road
FROM days
