WITH latest AS (
    SELECT shipment_id, last(status ORDER BY status_time, status_id) AS latest_status
    FROM shipment_status_history GROUP BY ALL
), deviations AS (
    SELECT shipment_id, abs(temperature_c - required_temperature_c) AS deviation
    FROM temperature_readings JOIN shipments USING (shipment_id)
), records AS (
    SELECT shipment_id, count(*) AS readings, count(*) FILTER (deviation > 3) AS outside,
           max(deviation) AS furthest
    FROM deviations GROUP BY ALL
), bills AS (
    FROM invoices QUALIFY invoice_id = max(invoice_id) OVER (PARTITION BY shipment_id)
), places AS (
    SELECT location_id, city || ', ' || province_state AS label FROM locations
)
SELECT shipment_id, reference_number, customer_name, a.label AS origin, b.label AS destination,
       cargo_type, latest_status, date_trunc('month', actual_delivery_at)::DATE AS delivery_month,
       actual_delivery_at > scheduled_delivery_at AS is_late, agreed_revenue,
       agreed_revenue - estimated_cost AS margin, ifnull(readings, 0) AS total_readings,
       ifnull(outside, 0) AS excursion_readings, furthest AS maximum_deviation_c,
       amount AS invoice_amount, payment_status
FROM shipments LEFT JOIN customers USING (customer_id) LEFT JOIN latest USING (shipment_id)
     LEFT JOIN records USING (shipment_id) LEFT JOIN bills USING (shipment_id)
     LEFT JOIN places a ON a.location_id = origin_location_id
     LEFT JOIN places b ON b.location_id = destination_location_id
