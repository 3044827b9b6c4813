WITH judged_customers AS (
    SELECT customer_id AS id, coalesce(stage, if(
           (email IS NULL OR customer_id = min(customer_id) OVER (
              PARTITION BY stage, email)), 'loaded', 'conflict')) AS fate
    FROM (SELECT DISTINCT *,
              CASE WHEN (length(customer_name) <= 120 AND length(ifnull(email, '')) <= 255
                         AND length(ifnull(phone, '')) <= 30 AND customer_type IN (
                         'RETAILER', 'GROWER', 'DISTRIBUTOR', 'MANUFACTURER', 'OTHER')
                        ) IS NOT TRUE THEN 'invalid'
              END AS stage
          FROM customers)
), judged_locations AS (
    SELECT location_id AS id, coalesce(stage, if(
           (address_line || postal_code IS NULL OR location_id = min(location_id) OVER (
              PARTITION BY stage, address_line, city, province_state, country, postal_code
           )), 'loaded', 'conflict')) AS fate
    FROM (SELECT DISTINCT *,
              CASE WHEN (length(ifnull(facility_name, '')) <= 120
                         AND length(ifnull(address_line, '')) <= 180
                         AND length(ifnull(postal_code, '')) <= 20
                         AND greatest(length(city), length(province_state), length(country)) <= 80
                        ) IS NOT TRUE THEN 'invalid'
              END AS stage
          FROM locations)
), judged_drivers AS (
    SELECT driver_id AS id, coalesce(stage, if(
           (driver_id = min(driver_id) OVER (
              PARTITION BY stage, license_number)), 'loaded', 'conflict')) AS fate
    FROM (SELECT DISTINCT *,
              CASE WHEN (greatest(length(first_name), length(last_name)) <= 60
                         AND length(license_number) <= 50) IS NOT TRUE THEN 'invalid'
              END AS stage
          FROM drivers)
), judged_vehicles AS (
    SELECT vehicle_id AS id, coalesce(stage, if(
           (vehicle_id = min(vehicle_id) OVER (
              PARTITION BY stage, unit_number)), 'loaded', 'conflict')) AS fate
    FROM (SELECT DISTINCT *,
              CASE WHEN (length(unit_number) <= 30 AND vehicle_type IN (
                         'TRACTOR', 'REFRIGERATED_TRAILER', 'DRY_VAN', 'STRAIGHT_TRUCK')
                         AND model_year BETWEEN 1990 AND 2100) IS NOT TRUE THEN 'invalid'
              END AS stage
          FROM vehicles)
), judged_shipments AS (
    SELECT shipment_id AS id, coalesce(stage, if(
           (shipment_id = min(shipment_id) OVER (
              PARTITION BY stage, reference_number)), 'loaded', 'conflict')) AS fate
    FROM (SELECT DISTINCT *,
              CASE WHEN (length(reference_number) <= 40 AND length(cargo_type) <= 80
                         AND customer_id IS NOT NULL
                         AND weight_kg > 0 AND agreed_revenue >= 0 AND estimated_cost >= 0
                         AND origin_location_id <> destination_location_id
                         AND scheduled_delivery_at > scheduled_pickup_at
                         AND (actual_delivery_at >= actual_pickup_at) IS NOT FALSE
                         AND (required_temperature_c BETWEEN -40 AND 25) IS NOT FALSE
                        ) IS NOT TRUE THEN 'invalid'
                   WHEN NOT (customer_id IN (
                             SELECT id FROM judged_customers WHERE fate = 'loaded')
                         AND origin_location_id IN (
                             SELECT id FROM judged_locations WHERE fate = 'loaded')
                         AND destination_location_id IN (
                             SELECT id FROM judged_locations WHERE fate = 'loaded')
                         AND (driver_id IS NULL OR driver_id IN (
                             SELECT id FROM judged_drivers WHERE fate = 'loaded'))
                         AND (vehicle_id IS NULL OR vehicle_id IN (
                             SELECT id FROM judged_vehicles WHERE fate = 'loaded'))) THEN 'orphan'
              END AS stage
          FROM shipments)
), judged_events AS (
    SELECT status_id AS id, coalesce(stage, if(
           (status_id = min(status_id) OVER (
              PARTITION BY stage, shipment_id, status, status_time)), 'loaded', 'conflict')) AS fate
    FROM (SELECT DISTINCT *,
              CASE WHEN (status IN ('CREATED', 'ASSIGNED', 'PICKED_UP', 'IN_TRANSIT', 'DELAYED',
                         'DELIVERED', 'CANCELLED')) IS NOT TRUE THEN 'invalid'
                   WHEN NOT (shipment_id IN (
                             SELECT id FROM judged_shipments WHERE fate = 'loaded')) THEN 'orphan'
              END AS stage
          FROM shipment_status_history)
), judged_readings AS (
    SELECT reading_id AS id, coalesce(stage, if(
           (reading_id = min(reading_id) OVER (
              PARTITION BY stage, shipment_id, sensor_id,
              recorded_at)), 'loaded', 'conflict')) AS fate
    FROM (SELECT DISTINCT *,
              CASE WHEN (temperature_c BETWEEN -80 AND 60
                         AND length(sensor_id) <= 50) IS NOT TRUE THEN 'invalid'
                   WHEN NOT (shipment_id IN (
                             SELECT id FROM judged_shipments WHERE fate = 'loaded')) THEN 'orphan'
              END AS stage
          FROM temperature_readings)
), judged_invoices AS (
    SELECT invoice_id AS id, coalesce(stage, if(
           (invoice_id = min(invoice_id) OVER (
              PARTITION BY stage, invoice_number)) AND (invoice_id = min(invoice_id) OVER (
              PARTITION BY stage, shipment_id)), 'loaded', 'conflict')) AS fate
    FROM (SELECT DISTINCT *,
              CASE WHEN (length(invoice_number) <= 40 AND amount >= 0 AND due_date >= invoice_date
                         AND if(paid_at IS NULL, payment_status IN ('PENDING', 'OVERDUE', 'VOID'),
                         payment_status = 'PAID')) IS NOT TRUE THEN 'invalid'
                   WHEN NOT (shipment_id IN (
                             SELECT id FROM judged_shipments WHERE fate = 'loaded')) THEN 'orphan'
              END AS stage
          FROM invoices)
), fates(table_name, fate) AS (
    SELECT 'customers', fate FROM judged_customers
    UNION ALL SELECT 'locations', fate FROM judged_locations
    UNION ALL SELECT 'drivers', fate FROM judged_drivers
    UNION ALL SELECT 'vehicles', fate FROM judged_vehicles
    UNION ALL SELECT 'shipments', fate FROM judged_shipments
    UNION ALL SELECT 'shipment_status_history', fate FROM judged_events
    UNION ALL SELECT 'temperature_readings', fate FROM judged_readings
    UNION ALL SELECT 'invoices', fate FROM judged_invoices
), inputs AS (
    SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
    UNION ALL SELECT 'locations', count(*) FROM locations
    UNION ALL SELECT 'drivers', count(*) FROM drivers
    UNION ALL SELECT 'vehicles', count(*) FROM vehicles
    UNION ALL SELECT 'shipments', count(*) FROM shipments
    UNION ALL SELECT 'shipment_status_history', count(*) FROM shipment_status_history
    UNION ALL SELECT 'temperature_readings', count(*) FROM temperature_readings
    UNION ALL SELECT 'invoices', count(*) FROM invoices
)
SELECT table_name, row_count AS input_rows, row_count - count(fate) AS copy_rows,
       count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'orphan') AS orphan_rows,
       count(*) FILTER (fate = 'conflict') AS conflict_rows,
       count(*) FILTER (fate = 'loaded') AS loaded_rows
FROM inputs LEFT JOIN fates USING (table_name) GROUP BY table_name, row_count
