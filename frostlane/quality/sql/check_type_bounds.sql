WITH report(table_name, constraint_name, violation_count) AS (
    SELECT 'customers', * FROM (UNPIVOT (
        SELECT count(*) FILTER (length(customer_name) > 120) AS customer_name,
               count(*) FILTER (length(customer_type) > 30) AS customer_type,
               count(*) FILTER (length(email) > 255) AS email,
               count(*) FILTER (length(phone) > 30) AS phone
        FROM customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'locations', * FROM (UNPIVOT (
        SELECT count(*) FILTER (length(facility_name) > 120) AS facility_name,
               count(*) FILTER (length(address_line) > 180) AS address_line,
               count(*) FILTER (length(city) > 80) AS city,
               count(*) FILTER (length(province_state) > 80) AS province_state,
               count(*) FILTER (length(country) > 80) AS country,
               count(*) FILTER (length(postal_code) > 20) AS postal_code
        FROM locations) ON COLUMNS(*))
    UNION ALL
    SELECT 'drivers', * FROM (UNPIVOT (
        SELECT count(*) FILTER (length(first_name) > 60) AS first_name,
               count(*) FILTER (length(last_name) > 60) AS last_name,
               count(*) FILTER (length(license_number) > 50) AS license_number
        FROM drivers) ON COLUMNS(*))
    UNION ALL
    SELECT 'vehicles', * FROM (UNPIVOT (
        SELECT count(*) FILTER (length(unit_number) > 30) AS unit_number,
               count(*) FILTER (length(vehicle_type) > 40) AS vehicle_type
        FROM vehicles) ON COLUMNS(*))
    UNION ALL
    SELECT 'shipments', * FROM (UNPIVOT (
        SELECT count(*) FILTER (length(reference_number) > 40) AS reference_number,
               count(*) FILTER (length(cargo_type) > 80) AS cargo_type
        FROM shipments) ON COLUMNS(*))
    UNION ALL
    SELECT 'shipment_status_history', * FROM (UNPIVOT (
        SELECT count(*) FILTER (length(status) > 30) AS status
        FROM shipment_status_history) ON COLUMNS(*))
    UNION ALL
    SELECT 'temperature_readings', * FROM (UNPIVOT (
        SELECT count(*) FILTER (length(sensor_id) > 50) AS sensor_id
        FROM temperature_readings) ON COLUMNS(*))
    UNION ALL
    SELECT 'invoices', * FROM (UNPIVOT (
        SELECT count(*) FILTER (length(invoice_number) > 40) AS invoice_number,
               count(*) FILTER (length(payment_status) > 20) AS payment_status
        FROM invoices) ON COLUMNS(*))
    UNION ALL
    SELECT 'bookings', * FROM (UNPIVOT (
        SELECT count(*) FILTER (abs(round(weight_kg, 2)) >= 100000000) AS weight_kg,
               count(*) FILTER (abs(round(agreed_revenue, 2)) >= 10000000000) AS agreed_revenue,
               count(*) FILTER (abs(round(estimated_cost, 2)) >= 10000000000) AS estimated_cost
        FROM bookings) ON COLUMNS(*))
)
FROM report
