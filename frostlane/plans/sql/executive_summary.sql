WITH totals AS (
    SELECT count(*) AS total, count(actual_delivery_at) AS delivered,
           count(*) FILTER (actual_delivery_at <= scheduled_delivery_at) AS on_time,
           sum(agreed_revenue) FILTER (actual_delivery_at IS NOT NULL) AS revenue,
           sum(estimated_cost) FILTER (actual_delivery_at IS NOT NULL) AS cost
    FROM shipments
)
SELECT total AS total_shipments, delivered AS delivered_shipments,
       total - delivered AS open_or_cancelled_shipments,
       round(100000 * on_time // nullif(delivered, 0) * 0.001, 2) AS on_time_delivery_pct,
       revenue AS delivered_revenue, revenue - cost AS estimated_margin
FROM totals
