SELECT *, row_number() OVER (ORDER BY shipment_id, recorded_at, reading_id) AS sequence_no
FROM (SELECT DISTINCT reading_id, shipment_id, recorded_at FROM temperature_readings)
