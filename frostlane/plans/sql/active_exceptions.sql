WITH latest AS (
    FROM shipment_status_history
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY (status_time, status_id) DESC) = 1
)
SELECT shipment_id, reference_number, customer_name, status AS latest_status, status_time,
       scheduled_delivery_at,
       round((epoch_us(TIMESTAMP '2026-07-16') - epoch_us(scheduled_delivery_at))
             // 36000000 * 0.01, 1) AS hours_past_scheduled_delivery,
       notes
FROM shipments JOIN latest USING (shipment_id) JOIN customers USING (customer_id)
WHERE actual_delivery_at IS NULL AND status IN ('PICKED_UP', 'IN_TRANSIT', 'DELAYED')
ORDER BY hours_past_scheduled_delivery DESC NULLS LAST, shipment_id
LIMIT 20
