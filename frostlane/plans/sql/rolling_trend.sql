WITH months AS (
    SELECT date_trunc('month', actual_delivery_at)::DATE AS delivery_month,
           count(*) AS loads, sum(agreed_revenue) AS revenue
    FROM shipments WHERE delivery_month IS NOT NULL GROUP BY ALL
), frames AS (
    SELECT *, count(*) OVER recent AS width, (1000 * sum(loads) OVER recent)::BIGINT AS all_loads,
           (1000 * sum(revenue) OVER recent)::BIGINT AS all_revenue
    FROM months WINDOW recent AS (ORDER BY delivery_month ROWS 2 PRECEDING)
)
SELECT delivery_month, loads AS delivered_shipments, revenue AS monthly_revenue,
       round(all_loads // width * 0.001, 2) AS rolling_3_month_shipments,
       round(all_revenue // width * 0.001, 2) AS rolling_3_month_revenue
FROM frames
ORDER BY delivery_month
