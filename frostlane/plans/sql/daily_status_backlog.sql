WITH periods AS (
    SELECT status, status_time::DATE AS first_day,
           lead(status_time::DATE) OVER (PARTITION BY shipment_id ORDER BY status_time, status_id)
               AS next_day
    FROM shipment_status_history
), days AS (
    SELECT generate_series::DATE AS status_date
    FROM generate_series(DATE '2025-01-01', DATE '2026-07-15', INTERVAL 1 DAY)
)
SELECT status_date, status, count(*) AS shipment_count
FROM days JOIN periods
  ON first_day <= status_date AND status_date < coalesce(next_day, DATE '9999-12-31')
GROUP BY ALL
