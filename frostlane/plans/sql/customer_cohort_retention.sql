WITH deliveries AS (
    SELECT customer_id, agreed_revenue, date_trunc('month', actual_delivery_at)::DATE
           AS delivered_in
    FROM shipments JOIN customers USING (customer_id) WHERE actual_delivery_at IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(delivered_in) AS cohort_month,
           count(*) OVER (PARTITION BY min(delivered_in)) AS members
    FROM deliveries GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, delivered_in) AS months_later,
       count(DISTINCT customer_id) AS active_customers, sum(agreed_revenue) AS revenue,
       round(100000 * active_customers // members * 0.001, 2) AS retained_pct
FROM deliveries JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_later, members
