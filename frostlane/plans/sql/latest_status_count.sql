SELECT count(*) AS shipments_with_status FROM (
    FROM shipment_status_history
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY (status_time, status_id) DESC) = 1
)
