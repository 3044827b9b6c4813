SELECT shipment_id, reference_number, status AS current_status, status_time, notes
FROM shipments JOIN shipment_status_history USING (shipment_id)
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY (status_time, status_id) DESC) = 1
