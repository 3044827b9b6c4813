WITH points AS (
    FROM location_coordinates
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), gaps AS (
    SELECT a.location_id AS a, b.location_id AS b,
           if(a.latitude = b.latitude
              AND (abs(a.latitude) = 90 OR abs(a.longitude - b.longitude) IN (0, 360)), 0,
              2 * 6371 * asin(sqrt(least(1,
                  sin(radians(a.latitude - b.latitude) / 2) ** 2
                  + cos(radians(a.latitude)) * cos(radians(b.latitude))
                    * sin(radians(a.longitude - b.longitude) / 2) ** 2)))) AS km
    FROM points a, points b
), lanes AS (
    SELECT origin_location_id, destination_location_id, km, count(*) AS loads,
           sum(agreed_revenue) AS revenue, sum(agreed_revenue - estimated_cost) AS margin
    FROM shipments LEFT JOIN gaps ON a = origin_location_id AND b = destination_location_id
    WHERE actual_delivery_at IS NOT NULL
      AND origin_location_id IN (SELECT location_id FROM locations)
      AND destination_location_id IN (SELECT location_id FROM locations)
    GROUP BY ALL
), peers AS (
    SELECT lane.origin_location_id, lane.destination_location_id, count(*) AS peer_lanes,
           sum(peer.revenue) / sum(peer.loads * peer.km) AS peer_revenue_per_km
    FROM lanes lane
    JOIN gaps origins ON origins.a = lane.origin_location_id AND origins.km <= 50
    JOIN lanes peer ON peer.origin_location_id = origins.b
    JOIN gaps destinations ON destinations.a = lane.destination_location_id
         AND destinations.b = peer.destination_location_id AND destinations.km <= 50
    WHERE lane.km > 0 AND peer.km > 0
      AND (origins.a <> origins.b OR destinations.a <> destinations.b)
    GROUP BY ALL
)
SELECT origin_location_id, destination_location_id, km AS distance_km, loads AS load_count,
       revenue / loads / nullif(km, 0) AS revenue_per_km,
       margin / loads / nullif(km, 0) AS margin_per_km,
       ifnull(peer_lanes, 0) AS peer_lanes, peer_revenue_per_km
FROM lanes LEFT JOIN peers USING (origin_location_id, destination_location_id)
