WITH report(table_name, constraint_name, violation_count, missing_keys) AS (
    SELECT 'shipments', 'fk_shipments_customer', count(id), count(DISTINCT id)
    FROM (SELECT customer_id AS id FROM shipments)
    WHERE id NOT IN (SELECT customer_id FROM customers)
    UNION ALL
    SELECT 'shipments', 'fk_shipments_driver', count(id), count(DISTINCT id)
    FROM (SELECT driver_id AS id FROM shipments)
    WHERE id NOT IN (SELECT driver_id FROM drivers)
    UNION ALL
    SELECT 'shipments', 'fk_shipments_vehicle', count(id), count(DISTINCT id)
    FROM (SELECT vehicle_id AS id FROM shipments)
    WHERE id NOT IN (SELECT vehicle_id FROM vehicles)
    UNION ALL
    SELECT 'shipments', 'fk_shipments_origin', count(id), count(DISTINCT id)
    FROM (SELECT origin_location_id AS id FROM shipments)
    WHERE id NOT IN (SELECT location_id FROM locations)
    UNION ALL
    SELECT 'shipments', 'fk_shipments_destination', count(id), count(DISTINCT id)
    FROM (SELECT destination_location_id AS id FROM shipments)
    WHERE id NOT IN (SELECT location_id FROM locations)
    UNION ALL
    SELECT 'shipment_status_history', 'fk_status_shipment', count(id), count(DISTINCT id)
    FROM (SELECT shipment_id AS id FROM shipment_status_history)
    WHERE id NOT IN (SELECT shipment_id FROM shipments)
    UNION ALL
    SELECT 'temperature_readings', 'fk_temperature_shipment', count(id), count(DISTINCT id)
    FROM (SELECT shipment_id AS id FROM temperature_readings)
    WHERE id NOT IN (SELECT shipment_id FROM shipments)
    UNION ALL
    SELECT 'invoices', 'fk_invoice_shipment', count(id), count(DISTINCT id)
    FROM (SELECT shipment_id AS id FROM invoices)
    WHERE id NOT IN (SELECT shipment_id FROM shipments)
)
FROM report
