SELECT DISTINCT status_id, reading_id, shipment_id, status_time, recorded_at,
       abs(temperature_c - required_temperature_c) AS deviation_c
FROM shipment_status_history JOIN temperature_readings USING (shipment_id)
     JOIN shipments USING (shipment_id)
WHERE status = 'DELAYED' AND deviation_c > 3
  AND recorded_at BETWEEN status_time AND status_time + to_hours(6)
