WITH totals AS (
    SELECT driver_id, count(*) AS loads, sum(agreed_revenue) AS revenue,
           count(*) FILTER (actual_delivery_at <= scheduled_delivery_at) AS on_time,
           round(100000 * on_time // loads * 0.001, 2) AS rate, count(actual_pickup_at) AS timed,
           sum(epoch_us(actual_delivery_at) - epoch_us(actual_pickup_at)) AS micros
    FROM shipments WHERE actual_delivery_at IS NOT NULL GROUP BY driver_id
)
SELECT row_number() OVER (ORDER BY -rate, -loads, driver_id) AS performance_rank, driver_id,
       concat(first_name, ' ', last_name) AS driver_name, loads AS delivered_shipments,
       on_time AS on_time_deliveries, rate AS on_time_pct,
       round((micros // nullif(3600000 * timed, 0))::BIGINT * 0.001, 2) AS average_transit_hours,
       revenue AS delivered_revenue
FROM totals JOIN drivers USING (driver_id)
ORDER BY performance_rank
LIMIT 15
