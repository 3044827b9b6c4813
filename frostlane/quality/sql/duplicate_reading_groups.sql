SELECT shipment_id, sensor_id, recorded_at, count(*) AS row_count,
       count(DISTINCT reading_id) AS distinct_ids, min(reading_id) AS first_reading_id,
       min(temperature_c) AS minimum_temperature_c, max(temperature_c) AS maximum_temperature_c,
       count(DISTINCT temperature_c) > 1 AS conflicting
FROM temperature_readings GROUP BY ALL HAVING count(*) > 1
