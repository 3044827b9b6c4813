WITH samples AS (
    SELECT shipment_id, sensor_id, recorded_at,
           arg_min(abs(temperature_c - required_temperature_c), reading_id) AS deviation
    FROM temperature_readings JOIN shipments USING (shipment_id)
    WHERE temperature_c BETWEEN -80 AND 60 AND required_temperature_c IS NOT NULL GROUP BY ALL
), held AS (
    SELECT *, coalesce(epoch_us(lead(recorded_at) OVER series) - epoch_us(recorded_at), 0) / 3.6e9
              AS hours
    FROM samples WINDOW series AS (PARTITION BY shipment_id, sensor_id ORDER BY recorded_at)
)
SELECT shipment_id, sensor_id, count(*) AS reading_count, sum(hours) AS covered_hours,
       sum(if(deviation > 3, hours, 0)) AS excursion_hours,
       sum(hours * greatest(deviation - 3, 0)) AS degree_hours, max(hours) AS longest_gap_hours
FROM held GROUP BY ALL
