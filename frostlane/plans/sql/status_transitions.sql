WITH steps AS (
    SELECT shipment_id, lag(status) OVER life AS from_status, status AS to_status,
           epoch_us(status_time) - epoch_us(lag(status_time) OVER life) AS micros
    FROM (SELECT DISTINCT * FROM shipment_status_history)
    WINDOW life AS (PARTITION BY shipment_id ORDER BY status_time, status_id)
)
SELECT from_status, to_status, count(*) AS transition_count,
       count(DISTINCT shipment_id) AS shipment_count,
       round((sum(micros) // (3600000 * count(*)))::BIGINT * 0.001, 2) AS average_hours,
       round(max(micros) // 3600000 * 0.001, 2) AS maximum_hours
FROM steps WHERE from_status IS NOT NULL GROUP BY ALL
