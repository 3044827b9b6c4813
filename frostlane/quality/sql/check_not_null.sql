WITH report(table_name, constraint_name, violation_count) AS (
    SELECT 'customers', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (email, phone)))
        FROM customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'locations', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (facility_name, address_line, postal_code)))
        FROM locations) ON COLUMNS(*))
    UNION ALL
    SELECT 'drivers', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM drivers) ON COLUMNS(*))
    UNION ALL
    SELECT 'vehicles', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM vehicles) ON COLUMNS(*))
    UNION ALL
    SELECT 'shipments', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (
            driver_id, vehicle_id, actual_pickup_at, actual_delivery_at, required_temperature_c)))
        FROM shipments) ON COLUMNS(*))
    UNION ALL
    SELECT 'shipment_status_history', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (notes)))
        FROM shipment_status_history) ON COLUMNS(*))
    UNION ALL
    SELECT 'temperature_readings', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM temperature_readings) ON COLUMNS(*))
    UNION ALL
    SELECT 'invoices', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (paid_at)))
        FROM invoices) ON COLUMNS(*))
)
FROM report
