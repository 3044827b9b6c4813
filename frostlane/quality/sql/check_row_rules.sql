WITH report(table_name, constraint_name, violation_count) AS (
    SELECT 'customers', 'customer_type', count(*) FROM customers
    WHERE customer_type NOT IN ('RETAILER', 'GROWER', 'DISTRIBUTOR', 'MANUFACTURER', 'OTHER')
    UNION ALL
    SELECT 'vehicles', 'vehicle_type', count(*) FROM vehicles
    WHERE vehicle_type NOT IN ('TRACTOR', 'REFRIGERATED_TRAILER', 'DRY_VAN', 'STRAIGHT_TRUCK')
    UNION ALL
    SELECT 'vehicles', 'model_year', count(*) FROM vehicles
    WHERE model_year < 1990 OR model_year > 2100
    UNION ALL
    SELECT 'shipments', 'weight_kg', count(*) FROM shipments
    WHERE weight_kg <= 0
    UNION ALL
    SELECT 'shipments', 'agreed_revenue', count(*) FROM shipments
    WHERE agreed_revenue < 0
    UNION ALL
    SELECT 'shipments', 'estimated_cost', count(*) FROM shipments
    WHERE estimated_cost < 0
    UNION ALL
    SELECT 'shipments', 'chk_different_locations', count(*) FROM shipments
    WHERE origin_location_id = destination_location_id
    UNION ALL
    SELECT 'shipments', 'chk_scheduled_timeline', count(*) FROM shipments
    WHERE scheduled_delivery_at <= scheduled_pickup_at
    UNION ALL
    SELECT 'shipments', 'chk_actual_timeline', count(*) FROM shipments
    WHERE actual_delivery_at < actual_pickup_at
    UNION ALL
    SELECT 'shipments', 'chk_required_temperature', count(*) FROM shipments
    WHERE required_temperature_c < -40 OR required_temperature_c > 25
    UNION ALL
    SELECT 'shipment_status_history', 'status', count(*) FROM shipment_status_history
    WHERE status NOT IN ('CREATED', 'ASSIGNED', 'PICKED_UP', 'IN_TRANSIT', 'DELAYED', 'DELIVERED',
                         'CANCELLED')
    UNION ALL
    SELECT 'temperature_readings', 'temperature_c', count(*) FROM temperature_readings
    WHERE temperature_c < -80 OR temperature_c > 60
    UNION ALL
    SELECT 'invoices', 'amount', count(*) FROM invoices
    WHERE amount < 0
    UNION ALL
    SELECT 'invoices', 'payment_status', count(*) FROM invoices
    WHERE payment_status NOT IN ('PENDING', 'PAID', 'OVERDUE', 'VOID')
    UNION ALL
    SELECT 'invoices', 'chk_invoice_dates', count(*) FROM invoices
    WHERE due_date < invoice_date
    UNION ALL
    SELECT 'invoices', 'chk_paid_timestamp', count(*) FROM invoices
    WHERE if(paid_at IS NULL, payment_status = 'PAID', payment_status <> 'PAID')
    UNION ALL
    SELECT 'shipment_feed', 'chk_shipments_source_system', count(*) FROM shipment_feed
    WHERE source_system NOT IN ('SYNTHETIC_GENERATOR', 'TMS', 'EDI', 'MANUAL')
)
FROM report
