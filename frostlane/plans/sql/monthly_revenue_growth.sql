WITH months AS (
    SELECT date_trunc('month', actual_delivery_at)::DATE AS delivery_month,
           count(*) AS delivered_shipments, sum(agreed_revenue) AS monthly_revenue,
           sum(agreed_revenue) - sum(estimated_cost) AS monthly_margin
    FROM shipments WHERE delivery_month IS NOT NULL GROUP BY ALL
)
SELECT this.*, earlier.monthly_revenue AS previous_month_revenue,
       round(100000 * ((this.monthly_revenue - earlier.monthly_revenue) * 100)::BIGINT
             // nullif((earlier.monthly_revenue * 100)::BIGINT, 0) * 0.001, 2) AS revenue_growth_pct
FROM months this ASOF LEFT JOIN months earlier ON this.delivery_month > earlier.delivery_month
ORDER BY this.delivery_month
