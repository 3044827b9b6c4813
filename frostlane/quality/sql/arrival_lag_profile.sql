WITH arrivals AS (
    SELECT 'shipment_status_history' AS table_name, created_at, status_time AS happened_at
    FROM shipment_status_history
    UNION ALL
    SELECT 'temperature_readings', created_at, recorded_at FROM temperature_readings
)
SELECT table_name, date_trunc('month', created_at)::DATE AS arrival_month, count(*) AS row_count,
       count(*) FILTER (created_at < happened_at) AS early_rows,
       count(*) FILTER (created_at > happened_at + to_hours(1)) AS over_an_hour_rows,
       count(*) FILTER (created_at > happened_at + to_hours(48)) AS over_limit_rows,
       round(max(epoch_us(created_at) - epoch_us(happened_at)) // 3600000 * 0.001, 2)
           AS longest_lag_hours,
       round(100000 * over_limit_rows // row_count * 0.001, 2) AS over_limit_pct
FROM arrivals GROUP BY table_name, arrival_month
