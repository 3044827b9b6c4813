WITH lanes AS (
    SELECT origin_location_id, destination_location_id, count(*) AS loads,
           sum(weight_kg) AS weight, sum(agreed_revenue) AS revenue, sum(estimated_cost) AS cost,
           count(actual_delivery_at) AS delivered,
           count(*) FILTER (actual_delivery_at <= scheduled_delivery_at) AS on_time
    FROM shipments GROUP BY ALL
), places AS (
    SELECT location_id, city || ', ' || province_state AS label FROM locations
)
SELECT origin_location_id, destination_location_id, a.label AS origin, b.label AS destination,
       loads AS shipment_count,
       round((weight * 1000)::BIGINT // loads * 0.001, 2) AS average_weight_kg,
       revenue AS total_revenue, revenue - cost AS estimated_margin,
       round(100000 * on_time // nullif(delivered, 0) * 0.001, 2) AS on_time_pct
FROM lanes JOIN places a ON a.location_id = origin_location_id
           JOIN places b ON b.location_id = destination_location_id
ORDER BY loads DESC, revenue DESC, origin_location_id, destination_location_id
LIMIT 15
