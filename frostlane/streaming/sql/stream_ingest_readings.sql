SELECT reading_id, shipment_id, sensor_id, recorded_at, temperature_c
FROM temperature_readings SEMI JOIN shipments USING (shipment_id)
WHERE temperature_c BETWEEN -80 AND 60 AND length(sensor_id) <= 50
QUALIFY row_number() OVER (PARTITION BY shipment_id, sensor_id, recorded_at ORDER BY reading_id) = 1
