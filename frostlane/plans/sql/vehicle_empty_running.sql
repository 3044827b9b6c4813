WITH trips AS (
    SELECT vehicle_id, lead(origin_location_id) OVER tour <> destination_location_id AS moves,
           epoch_us(lead(actual_pickup_at) OVER tour) - epoch_us(actual_delivery_at) AS wait
    FROM shipments WHERE actual_delivery_at > actual_pickup_at AND vehicle_id IS NOT NULL
    WINDOW tour AS (PARTITION BY vehicle_id ORDER BY actual_pickup_at, shipment_id)
)
SELECT vehicle_id, count(*) AS trip_count, count(*) FILTER (wait >= 0) AS turnarounds,
       count(*) FILTER (wait >= 0 AND moves) AS empty_runs,
       round((sum(wait) FILTER (wait >= 0) // nullif(3600000 * turnarounds, 0))::BIGINT * 0.001, 2)
           AS average_turnaround_hours,
       round(100000 * empty_runs // nullif(turnarounds, 0) * 0.001, 2) AS empty_run_pct
FROM trips GROUP BY vehicle_id
