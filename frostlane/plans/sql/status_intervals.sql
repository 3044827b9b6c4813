SELECT status_id, shipment_id, row_number() OVER life AS event_no, status,
       status_time AS valid_from, lead(status_time) OVER life AS valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM shipment_status_history)
WINDOW life AS (PARTITION BY shipment_id ORDER BY status_time, status_id)
