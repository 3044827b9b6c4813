WITH report(table_name, row_count, min_id, max_id) AS (
    SELECT 'customers', count(*), min(customer_id), max(customer_id)
    FROM customers
    UNION ALL
    SELECT 'locations', count(*), min(location_id), max(location_id)
    FROM locations
    UNION ALL
    SELECT 'drivers', count(*), min(driver_id), max(driver_id)
    FROM drivers
    UNION ALL
    SELECT 'vehicles', count(*), min(vehicle_id), max(vehicle_id)
    FROM vehicles
    UNION ALL
    SELECT 'shipments', count(*), min(shipment_id), max(shipment_id)
    FROM shipments
    UNION ALL
    SELECT 'shipment_status_history', count(*), min(status_id), max(status_id)
    FROM shipment_status_history
    UNION ALL
    SELECT 'temperature_readings', count(*), min(reading_id), max(reading_id)
    FROM temperature_readings
    UNION ALL
    SELECT 'invoices', count(*), min(invoice_id), max(invoice_id)
    FROM invoices
)
FROM report
