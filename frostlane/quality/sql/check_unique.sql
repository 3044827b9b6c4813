WITH report(table_name, constraint_name, duplicate_groups, violation_count) AS (
    SELECT 'customers', 'email', count(*), ifnull(sum(n), 0)::BIGINT
    FROM (SELECT email, count(*) AS n
          FROM customers GROUP BY ALL HAVING n > 1) WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'drivers', 'license_number', count(*), ifnull(sum(n), 0)::BIGINT
    FROM (SELECT license_number, count(*) AS n
          FROM drivers GROUP BY ALL HAVING n > 1) WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'vehicles', 'unit_number', count(*), ifnull(sum(n), 0)::BIGINT
    FROM (SELECT unit_number, count(*) AS n
          FROM vehicles GROUP BY ALL HAVING n > 1) WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'shipments', 'reference_number', count(*), ifnull(sum(n), 0)::BIGINT
    FROM (SELECT reference_number, count(*) AS n
          FROM shipments GROUP BY ALL HAVING n > 1) WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'invoices', 'invoice_number', count(*), ifnull(sum(n), 0)::BIGINT
    FROM (SELECT invoice_number, count(*) AS n
          FROM invoices GROUP BY ALL HAVING n > 1) WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'invoices', 'shipment_id', count(*), ifnull(sum(n), 0)::BIGINT
    FROM (SELECT shipment_id, count(*) AS n
          FROM invoices GROUP BY ALL HAVING n > 1) WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'locations', 'uq_location_address', count(*), ifnull(sum(n), 0)::BIGINT
    FROM (SELECT address_line, city, province_state, country, postal_code, count(*) AS n
          FROM locations GROUP BY ALL HAVING n > 1) WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'shipment_status_history', 'uq_shipment_status_event', count(*),
           ifnull(sum(n), 0)::BIGINT
    FROM (SELECT shipment_id, status, status_time, count(*) AS n
          FROM shipment_status_history GROUP BY ALL HAVING n > 1) WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'temperature_readings', 'uq_sensor_reading', count(*), ifnull(sum(n), 0)::BIGINT
    FROM (SELECT shipment_id, sensor_id, recorded_at, count(*) AS n
          FROM temperature_readings GROUP BY ALL HAVING n > 1) WHERE COLUMNS(*) IS NOT NULL
)
FROM report
