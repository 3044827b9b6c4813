WITH excursions AS (
    SELECT shipment_id FROM temperature_readings JOIN shipments USING (shipment_id)
    WHERE abs(temperature_c - required_temperature_c) > 3
), counts(exception_name, issue_count) AS (
    VALUES
    ('Late completed deliveries',
     (SELECT count(*) FROM shipments WHERE actual_delivery_at > scheduled_delivery_at)),
    ('Currently unassigned, non-cancelled shipments',
     (SELECT count(*) FROM shipments WHERE driver_id IS NULL AND shipment_id NOT IN (
          SELECT shipment_id FROM shipment_status_history WHERE status = 'CANCELLED'))),
    ('Temperature excursion readings (> 3 C from target)', (SELECT count(*) FROM excursions)),
    ('Shipments with at least one temperature excursion',
     (SELECT count(DISTINCT shipment_id) FROM excursions)),
    ('Overdue invoices', (SELECT count(*) FROM invoices WHERE payment_status = 'OVERDUE')),
    ('Outstanding invoice count',
     (SELECT count(*) FROM invoices WHERE payment_status IN ('PENDING', 'OVERDUE')))
)
SELECT *, 'REVIEW' AS result FROM counts
