WITH totals AS (
    SELECT customer_id, customer_name, count(shipment_id) AS total,
           count(actual_delivery_at) AS delivered,
           count(*) FILTER (actual_delivery_at > scheduled_delivery_at) AS late,
           count(*) FILTER (actual_delivery_at <= scheduled_delivery_at) AS on_time,
           sum(if(actual_delivery_at IS NULL, 0, agreed_revenue)) AS revenue
    FROM customers LEFT JOIN shipments USING (customer_id) GROUP BY ALL
)
SELECT customer_id, customer_name, total AS shipment_count, delivered AS delivered_count,
       late AS late_count,
       round(100000 * on_time // nullif(delivered, 0) * 0.001, 2) AS on_time_pct,
       revenue AS delivered_revenue
FROM totals
