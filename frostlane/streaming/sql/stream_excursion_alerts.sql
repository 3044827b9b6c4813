SELECT DISTINCT reading_id, shipment_id, customer_id, sensor_id, recorded_at, temperature_c,
       abs(temperature_c - required_temperature_c) AS deviation_c,
       if(temperature_c > required_temperature_c, 'WARM', 'COLD') AS direction
FROM temperature_readings JOIN shipments USING (shipment_id) WHERE deviation_c > 3
