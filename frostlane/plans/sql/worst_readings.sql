SELECT reference_number, cargo_type, required_temperature_c AS target_temperature_c,
       temperature_c AS recorded_temperature_c,
       abs(recorded_temperature_c - target_temperature_c) AS deviation_c, recorded_at, sensor_id
FROM temperature_readings JOIN shipments USING (shipment_id) WHERE deviation_c > 3
ORDER BY deviation_c DESC, recorded_at, reading_id
LIMIT 15
