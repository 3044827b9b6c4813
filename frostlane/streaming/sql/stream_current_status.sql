SELECT shipment_id, status_id, status AS current_status, status_time, notes,
       bool_or(status = 'CANCELLED') OVER (PARTITION BY shipment_id) AS ever_cancelled
FROM shipment_status_history
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY (status_time, status_id) DESC) = 1
