WITH waits AS (
    SELECT d.destination_location_id AS location_id,
           min(epoch_us(p.scheduled_pickup_at) - epoch_us(d.actual_delivery_at)) AS wait
    FROM shipments d LEFT JOIN shipments p
      ON p.origin_location_id = d.destination_location_id
     AND p.origin_location_id <> p.destination_location_id
     AND p.scheduled_pickup_at BETWEEN d.actual_delivery_at AND d.actual_delivery_at + to_hours(24)
    WHERE d.actual_delivery_at IS NOT NULL AND d.destination_location_id IS NOT NULL
    GROUP BY d.shipment_id, d.destination_location_id
)
SELECT location_id, count(*) AS deliveries, count(wait) AS with_backhaul,
       round(100000 * with_backhaul // deliveries * 0.001, 2) AS backhaul_pct,
       round((sum(wait) // nullif(3600000 * with_backhaul, 0))::BIGINT * 0.001, 2)
           AS average_wait_hours
FROM waits GROUP BY location_id
