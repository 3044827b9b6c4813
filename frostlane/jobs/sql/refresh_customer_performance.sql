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
), states AS (
    SELECT 'before' AS state, c.customer_id AS account, s.*
    FROM customers c LEFT JOIN shipments s ON s.customer_id = c.customer_id
    UNION ALL BY NAME
    SELECT 'after' AS state, c.customer_id AS account, s.*
    FROM customers c LEFT JOIN merged s ON s.customer_id = c.customer_id
), figures AS (
    SELECT state, account AS customer_id, count(shipment_id) AS shipment_count,
           count(actual_delivery_at) AS delivered_count,
           count(*) FILTER (actual_delivery_at > scheduled_delivery_at) AS late_count,
           round(100000 * count(*) FILTER (actual_delivery_at <= scheduled_delivery_at)
                 // nullif(delivered_count, 0) * 0.001, 2) AS on_time_pct,
           sum(if(actual_delivery_at IS NULL, 0, agreed_revenue)) AS delivered_revenue
    FROM states GROUP BY state, account
)
SELECT * EXCLUDE (state), count(*) = 1 AS changed
FROM figures GROUP BY ALL HAVING bool_or(state = 'after')
