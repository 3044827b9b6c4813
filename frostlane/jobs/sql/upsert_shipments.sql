WITH winners AS (
    FROM shipment_feed
    WHERE source_system IN ('SYNTHETIC_GENERATOR', 'TMS', 'EDI', 'MANUAL')
      AND length(reference_number) <= 40 AND length(cargo_type) <= 80 AND customer_id IS NOT NULL
      AND weight_kg > 0 AND agreed_revenue >= 0 AND estimated_cost >= 0
      AND origin_location_id <> destination_location_id
      AND scheduled_delivery_at > scheduled_pickup_at
      AND (actual_delivery_at >= actual_pickup_at) IS NOT FALSE
      AND (required_temperature_c BETWEEN -40 AND 25) IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY sent_at DESC, message_id DESC) = 1
), merged AS (
    SELECT *, 'SYNTHETIC_GENERATOR' AS source_system FROM shipments
    WHERE shipment_id NOT IN (SELECT shipment_id FROM winners)
    UNION ALL BY NAME
    FROM winners
)
SELECT * EXCLUDE (created_at, message_id, batch_id, change_type, sent_at),
       CASE WHEN message_id IS NULL THEN 'KEPT'
            WHEN shipment_id IN (SELECT shipment_id FROM shipments) THEN 'UPDATED'
            ELSE 'INSERTED' END AS merge_action
FROM merged
