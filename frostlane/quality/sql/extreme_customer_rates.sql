SELECT count(*) AS extreme_customer_rates FROM (
    SELECT count(*) AS loads, count(*) FILTER (actual_delivery_at <= scheduled_delivery_at)
           AS on_time
    FROM shipments WHERE actual_delivery_at IS NOT NULL GROUP BY customer_id
) WHERE 20000 * on_time < loads OR 20000 * on_time >= 19999 * loads
