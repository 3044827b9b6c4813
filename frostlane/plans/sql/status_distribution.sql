SELECT status AS latest_status, count(*) AS shipment_count FROM (
    SELECT status FROM shipments JOIN shipment_status_history USING (shipment_id)
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY (status_time, status_id) DESC) = 1
) GROUP BY ALL
