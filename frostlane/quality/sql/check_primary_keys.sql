WITH report(table_name, constraint_name, duplicate_groups, violation_count) AS (
    SELECT 'customers', 'customer_id', count(DISTINCT customer_id), count(*) FROM (
        FROM customers
        QUALIFY customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id) > 1)
    UNION ALL
    SELECT 'locations', 'location_id', count(DISTINCT location_id), count(*) FROM (
        FROM locations
        QUALIFY location_id IS NULL OR count(*) OVER (PARTITION BY location_id) > 1)
    UNION ALL
    SELECT 'drivers', 'driver_id', count(DISTINCT driver_id), count(*) FROM (
        FROM drivers
        QUALIFY driver_id IS NULL OR count(*) OVER (PARTITION BY driver_id) > 1)
    UNION ALL
    SELECT 'vehicles', 'vehicle_id', count(DISTINCT vehicle_id), count(*) FROM (
        FROM vehicles
        QUALIFY vehicle_id IS NULL OR count(*) OVER (PARTITION BY vehicle_id) > 1)
    UNION ALL
    SELECT 'shipments', 'shipment_id', count(DISTINCT shipment_id), count(*) FROM (
        FROM shipments
        QUALIFY shipment_id IS NULL OR count(*) OVER (PARTITION BY shipment_id) > 1)
    UNION ALL
    SELECT 'shipment_status_history', 'status_id', count(DISTINCT status_id), count(*) FROM (
        FROM shipment_status_history
        QUALIFY status_id IS NULL OR count(*) OVER (PARTITION BY status_id) > 1)
    UNION ALL
    SELECT 'temperature_readings', 'reading_id', count(DISTINCT reading_id), count(*) FROM (
        FROM temperature_readings
        QUALIFY reading_id IS NULL OR count(*) OVER (PARTITION BY reading_id) > 1)
    UNION ALL
    SELECT 'invoices', 'invoice_id', count(DISTINCT invoice_id), count(*) FROM (
        FROM invoices
        QUALIFY invoice_id IS NULL OR count(*) OVER (PARTITION BY invoice_id) > 1)
)
FROM report
