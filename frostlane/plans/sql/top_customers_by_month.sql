WITH totals AS (
    SELECT date_trunc('month', actual_delivery_at)::DATE AS delivery_month, customer_id,
           customer_name, count(*) AS loads, sum(agreed_revenue) AS revenue
    FROM shipments JOIN customers USING (customer_id)
    WHERE delivery_month IS NOT NULL GROUP BY ALL
)
SELECT delivery_month,
       dense_rank() OVER (PARTITION BY delivery_month ORDER BY -revenue) AS revenue_rank,
       customer_id, customer_name, loads AS delivered_shipments, revenue AS monthly_revenue
FROM totals QUALIFY revenue_rank <= 3
ORDER BY delivery_month DESC, revenue_rank, customer_id
LIMIT 36
