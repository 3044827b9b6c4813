WITH allowed AS (
    FROM delete_requests
    WHERE request_id NOT IN (
        SELECT request_id
        FROM delete_requests JOIN shipments USING (shipment_id) JOIN invoices USING (shipment_id))
)
SELECT shipment_id,
       (SELECT count(*) FROM shipment_status_history e WHERE e.shipment_id = s.shipment_id)
           AS events_deleted,
       (SELECT count(*) FROM temperature_readings r WHERE r.shipment_id = s.shipment_id)
           AS readings_deleted
FROM shipments s SEMI JOIN allowed USING (shipment_id)
