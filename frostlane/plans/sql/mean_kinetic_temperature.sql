WITH samples AS (
    SELECT shipment_id, required_temperature_c AS target_temperature_c, sensor_id, recorded_at,
           arg_min(temperature_c, reading_id)::DOUBLE AS degrees
    FROM temperature_readings JOIN shipments USING (shipment_id)
    WHERE temperature_c BETWEEN -80 AND 60 AND required_temperature_c IS NOT NULL GROUP BY ALL
), held AS (
    SELECT *, epoch_us(lead(recorded_at) OVER series) - epoch_us(recorded_at) AS micros
    FROM samples WINDOW series AS (PARTITION BY shipment_id, sensor_id ORDER BY recorded_at)
)
SELECT shipment_id, target_temperature_c, sum(micros * degrees) / sum(micros) AS mean_temperature_c,
       -10000 / ln(sum(micros * exp(-10000 / (degrees + 273.15))) / sum(micros)) - 273.15
           AS kinetic_temperature_c,
       exp(10000 / greatest(target_temperature_c + 273.15, 100)
           - 10000 / (kinetic_temperature_c + 273.15)) AS spoilage_factor
FROM held WHERE micros IS NOT NULL GROUP BY shipment_id, target_temperature_c
