WITH findings AS (
    SELECT shipment_id,
        list_count([reference_number, cargo_type]) < 2
            OR list_count([customer_id, origin_location_id, destination_location_id]) < 3
            OR list_count([scheduled_pickup_at, scheduled_delivery_at]) < 2 AS DQ01,
        count(*) OVER (PARTITION BY reference_number) > 1 AS DQ02,
        (customer_id IN (SELECT customer_id FROM customers)
            AND origin_location_id IN (SELECT location_id FROM locations)
            AND destination_location_id IN (SELECT location_id FROM locations)
            AND (driver_id IS NULL OR driver_id IN (SELECT driver_id FROM drivers))
            AND (vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM vehicles))
        ) IS NOT TRUE AS DQ03,
        origin_location_id = destination_location_id AS DQ04,
        scheduled_delivery_at <= scheduled_pickup_at OR actual_delivery_at < actual_pickup_at
            AS DQ05,
        shipment_id NOT IN (SELECT shipment_id FROM shipment_status_history) AS DQ06,
        (actual_delivery_at IS NULL) = (shipment_id IN (
            SELECT shipment_id FROM shipment_status_history WHERE status = 'DELIVERED')) AS DQ07,
        list_count([actual_pickup_at, actual_delivery_at]) + list_count([driver_id, vehicle_id]) > 0
            AND shipment_id IN (
                SELECT shipment_id FROM shipment_status_history WHERE status = 'CANCELLED') AS DQ08,
        required_temperature_c IS NOT NULL AND actual_pickup_at IS NOT NULL
            AND shipment_id NOT IN (SELECT shipment_id FROM temperature_readings) AS DQ09,
        required_temperature_c IS NULL
            AND shipment_id IN (SELECT shipment_id FROM temperature_readings) AS DQ10,
        shipment_id IN (SELECT shipment_id FROM temperature_readings
                        GROUP BY shipment_id, sensor_id, recorded_at HAVING count(*) > 1) AS DQ11,
        actual_delivery_at IS NOT NULL
            AND shipment_id NOT IN (SELECT shipment_id FROM invoices) AS DQ12,
        actual_delivery_at IS NULL AND shipment_id IN (SELECT shipment_id FROM invoices) AS DQ13,
        shipment_id IN (SELECT shipment_id FROM invoices JOIN shipments USING (shipment_id)
                        WHERE abs(amount - agreed_revenue) > 0.01) AS DQ14,
        shipment_id IN (SELECT shipment_id FROM invoices
                        WHERE (payment_status = 'PAID') = (paid_at IS NULL)) AS DQ15
    FROM shipments
)
SELECT shipment_id, check_id
FROM (UNPIVOT findings ON COLUMNS('DQ') INTO NAME check_id VALUE failed) WHERE failed
