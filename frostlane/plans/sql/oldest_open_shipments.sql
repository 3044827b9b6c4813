SELECT shipment_id, reference_number, customer_id, scheduled_delivery_at
FROM shipments
WHERE scheduled_delivery_at::DATE < DATE '2026-07-16' AND actual_delivery_at IS NULL
ORDER BY scheduled_delivery_at, shipment_id
LIMIT 50
