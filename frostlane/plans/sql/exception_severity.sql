WITH latest AS (
    SELECT shipment_id, last(status ORDER BY status_time, status_id) AS latest_status
    FROM shipment_status_history GROUP BY ALL
), deviations AS (
    SELECT shipment_id, abs(temperature_c - required_temperature_c) AS deviation
    FROM temperature_readings JOIN shipments USING (shipment_id)
), records AS (
    SELECT shipment_id, count(*) FILTER (deviation > 3) AS outside, max(deviation) AS furthest
    FROM deviations GROUP BY ALL
), bills AS (
    SELECT shipment_id, last(payment_status ORDER BY invoice_id) AS payment_status
    FROM invoices GROUP BY ALL
)
SELECT shipment_id, reference_number, customer_name, latest_status,
       ifnull(outside, 0) AS temperature_excursions, ifnull(furthest, 0) AS max_temp_deviation_c,
       payment_status,
       if(actual_delivery_at > scheduled_delivery_at, 3, 0) + if(outside > 0, 4, 0)
       + if(payment_status = 'OVERDUE', 2, 0)
       + if(actual_delivery_at IS NULL AND latest_status = 'DELAYED', 2, 0) AS severity_score
FROM shipments JOIN customers USING (customer_id) JOIN latest USING (shipment_id)
     LEFT JOIN records USING (shipment_id) LEFT JOIN bills USING (shipment_id)
WHERE severity_score > 0
ORDER BY severity_score DESC, reference_number NULLS LAST, shipment_id
LIMIT 25
