WITH delivered AS (
    SELECT date_trunc('month', actual_delivery_at)::DATE AS delivery_month, customer_type,
           cargo_type, actual_delivery_at <= scheduled_delivery_at AS on_time,
           agreed_revenue, estimated_cost
    FROM shipments LEFT JOIN customers USING (customer_id) WHERE actual_delivery_at IS NOT NULL
)
SELECT grouping(delivery_month, customer_type, cargo_type) AS rolled_up,
       delivery_month, customer_type, cargo_type, count(*) AS delivered_shipments,
       round(100000 * count(*) FILTER (on_time) // count(*) * 0.001, 2) AS on_time_pct,
       sum(agreed_revenue) AS delivered_revenue,
       sum(agreed_revenue) - sum(estimated_cost) AS estimated_margin
FROM delivered GROUP BY CUBE (delivery_month, customer_type, cargo_type) HAVING count(*) > 0
