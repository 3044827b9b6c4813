WITH orders AS (
    SELECT status = 'CANCELLED' AS cancelled, actual_delivery_at IS NULL AND NOT cancelled
           AS pending,
           year(scheduled_pickup_at) < 2026 AS stale
    FROM shipments JOIN shipment_status_history USING (shipment_id)
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY (status_time, status_id) DESC) = 1
)
SELECT count(*) FILTER (cancelled) AS cancelled_shipments,
       count(*) FILTER (pending) AS open_non_cancelled,
       count(*) FILTER (pending AND stale) AS historical_open
FROM orders
