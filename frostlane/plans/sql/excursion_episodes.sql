WITH samples AS (
    SELECT shipment_id, sensor_id, recorded_at,
           arg_min(abs(temperature_c - required_temperature_c), reading_id) AS deviation
    FROM temperature_readings JOIN shipments USING (shipment_id)
    WHERE temperature_c BETWEEN -80 AND 60 AND required_temperature_c IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (deviation <= 3) OVER series AS run,
           lead(recorded_at) OVER series AS next_at
    FROM samples WINDOW series AS (PARTITION BY shipment_id, sensor_id ORDER BY recorded_at)
)
SELECT shipment_id, sensor_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
       last(next_at ORDER BY recorded_at) AS recovered_at, count(*) AS reading_count,
       max(deviation) AS peak_deviation_c
FROM runs WHERE deviation > 3 GROUP BY shipment_id, sensor_id, run
