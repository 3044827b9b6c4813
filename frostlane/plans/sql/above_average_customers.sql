WITH totals AS (
    SELECT customer_id, customer_name, count(*) AS loads, sum(agreed_revenue) AS revenue
    FROM shipments JOIN customers USING (customer_id)
    WHERE actual_delivery_at IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER () AS peers, revenue * peers - sum(revenue) OVER () AS surplus
    FROM totals
)
SELECT customer_id, customer_name, loads AS delivered_shipments, revenue AS lifetime_revenue,
       round((surplus * 1000)::BIGINT // peers * 0.001, 2) AS revenue_above_average
FROM compared WHERE surplus > 0
ORDER BY revenue DESC, customer_id
LIMIT 20
