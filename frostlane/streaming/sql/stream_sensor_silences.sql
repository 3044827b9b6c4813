SELECT shipment_id, sensor_id, recorded_at AS silent_from,
       lead(recorded_at) OVER (PARTITION BY shipment_id, sensor_id ORDER BY recorded_at)
           AS silent_until
FROM temperature_readings QUALIFY silent_until > silent_from + to_hours(6)
