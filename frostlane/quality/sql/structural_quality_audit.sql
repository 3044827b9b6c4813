WITH counts(check_id, issue_count) AS (
    SELECT 'DQ01', count(*) FROM shipments
    WHERE list_count([reference_number, cargo_type]) < 2
       OR list_count([customer_id, origin_location_id, destination_location_id]) < 3
       OR list_count([scheduled_pickup_at, scheduled_delivery_at]) < 2
    UNION ALL
    SELECT 'DQ02', count(*) FILTER (uses > 1)
    FROM (SELECT count(*) AS uses FROM shipments GROUP BY reference_number)
    UNION ALL
    SELECT 'DQ03', count(*) - count(*) FILTER (
        customer_id IN (SELECT customer_id FROM customers)
        AND origin_location_id IN (SELECT location_id FROM locations)
        AND destination_location_id IN (SELECT location_id FROM locations)
        AND (driver_id IS NULL OR driver_id IN (SELECT driver_id FROM drivers))
        AND (vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM vehicles)))
    FROM shipments
    UNION ALL
    SELECT 'DQ04', count(*) FILTER (origin_location_id = destination_location_id) FROM shipments
    UNION ALL
    SELECT 'DQ05', count(*) FROM shipments
    WHERE scheduled_delivery_at <= scheduled_pickup_at OR actual_delivery_at < actual_pickup_at
    UNION ALL
    SELECT 'DQ06', count(*) FROM shipments ANTI JOIN shipment_status_history USING (shipment_id)
    UNION ALL
    SELECT 'DQ07', count(*) FROM shipments
    WHERE (actual_delivery_at IS NULL) = (shipment_id IN (
        SELECT shipment_id FROM shipment_status_history WHERE status = 'DELIVERED'))
    UNION ALL
    SELECT 'DQ08', count(DISTINCT shipment_id)
    FROM shipments JOIN shipment_status_history USING (shipment_id)
    WHERE status = 'CANCELLED'
      AND list_count([actual_pickup_at, actual_delivery_at])
          + list_count([driver_id, vehicle_id]) > 0
    UNION ALL
    SELECT 'DQ09', count(actual_pickup_at) FILTER (required_temperature_c IS NOT NULL)
    FROM shipments ANTI JOIN temperature_readings USING (shipment_id)
    UNION ALL
    SELECT 'DQ10', count(*) - count(required_temperature_c)
    FROM shipments SEMI JOIN temperature_readings USING (shipment_id)
    UNION ALL
    SELECT 'DQ11', count(*) FILTER (uses > 1)
    FROM (SELECT count(*) AS uses FROM temperature_readings
        GROUP BY shipment_id, sensor_id, recorded_at)
    UNION ALL
    SELECT 'DQ12', count(actual_delivery_at) FROM shipments ANTI JOIN invoices USING (shipment_id)
    UNION ALL
    SELECT 'DQ13', count(*) - count(actual_delivery_at)
    FROM invoices JOIN shipments USING (shipment_id)
    UNION ALL
    SELECT 'DQ14', count(*) FILTER (abs(amount - agreed_revenue) > 0.01)
    FROM invoices JOIN shipments USING (shipment_id)
    UNION ALL
    SELECT 'DQ15', count(*) FILTER ((payment_status = 'PAID') = (paid_at IS NULL)) FROM invoices
)
SELECT *, if(issue_count = 0, 'PASS', 'FAIL') AS result FROM counts
