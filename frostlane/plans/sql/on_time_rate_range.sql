WITH rates AS (
    SELECT count(*) FILTER (actual_delivery_at <= scheduled_delivery_at) AS on_time,
           round(100000 * on_time // count(*) * 0.001, 2) AS rate
    FROM shipments JOIN customers USING (customer_id)
    WHERE actual_delivery_at IS NOT NULL GROUP BY customer_id
)
SELECT count(*) AS rated_customers, min(rate) AS lowest_on_time_pct,
       max(rate) AS highest_on_time_pct
FROM rates
