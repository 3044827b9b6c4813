WITH totals AS (
    SELECT customer_id, count(*) AS total, count(actual_delivery_at) AS delivered,
           count(*) FILTER (actual_delivery_at > scheduled_delivery_at) AS late,
           count(*) FILTER (actual_delivery_at <= scheduled_delivery_at) AS on_time,
           sum(agreed_revenue) FILTER (actual_delivery_at IS NOT NULL) AS revenue,
           sum(estimated_cost) FILTER (actual_delivery_at IS NOT NULL) AS cost
    FROM shipments GROUP BY ALL
)
SELECT customer_id, customer_name, total AS shipment_count, delivered AS delivered_count,
       late AS late_delivery_count,
       round(100000 * on_time // nullif(delivered, 0) * 0.001, 2) AS on_time_pct,
       revenue AS delivered_revenue, revenue - cost AS estimated_margin
FROM totals JOIN customers USING (customer_id)
ORDER BY revenue DESC NULLS LAST, customer_id
LIMIT 15
