WITH points AS (
    FROM location_coordinates SEMI JOIN locations USING (location_id)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), trips AS (
    SELECT *, lead(origin_location_id) OVER later AS next_origin,
           lead(actual_pickup_at) OVER later AS next_pickup
    FROM shipments WHERE vehicle_id IS NOT NULL AND actual_delivery_at > actual_pickup_at
    WINDOW later AS (PARTITION BY vehicle_id ORDER BY actual_pickup_at, shipment_id)
), legs(vehicle_id, loaded, revenue, start, finish) AS (
    SELECT vehicle_id, true, agreed_revenue, origin_location_id, destination_location_id FROM trips
    UNION ALL
    SELECT vehicle_id, false, 0, destination_location_id, next_origin FROM trips
    WHERE next_pickup >= actual_delivery_at
), measured AS (
    SELECT legs.*,
           sin(radians(a.latitude - b.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(a.longitude - b.longitude) / 2) ** 2 AS haversine,
           if(a.latitude = b.latitude
              AND (abs(a.latitude) = 90 OR abs(a.longitude - b.longitude) IN (0, 360)), 0,
              2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine)))) AS km
    FROM legs LEFT JOIN points a ON a.location_id = start
    LEFT JOIN points b ON b.location_id = finish
)
SELECT vehicle_id, ifnull(sum(km) FILTER (loaded), 0) AS loaded_km,
       ifnull(sum(km) FILTER (NOT loaded), 0) AS empty_km,
       empty_km / nullif(sum(km), 0) AS empty_share,
       sum(revenue) FILTER (km IS NOT NULL) / nullif(sum(km), 0) AS revenue_per_km,
       count(*) - count(km) AS unmeasured_legs
FROM measured GROUP BY vehicle_id
