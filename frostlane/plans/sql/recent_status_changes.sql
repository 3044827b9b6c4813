SELECT shipment_id, reference_number, status AS latest_status, status_time, actual_delivery_at
FROM shipments JOIN shipment_status_history USING (shipment_id)
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY (status_time, status_id) DESC) = 1
ORDER BY status_time DESC, shipment_id
LIMIT 20
