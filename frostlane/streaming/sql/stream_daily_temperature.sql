SELECT shipment_id, recorded_at::DATE AS reading_date, count(*) AS reading_count,
       min(temperature_c) AS minimum_temperature_c, max(temperature_c) AS maximum_temperature_c,
       round((sum(temperature_c) * 1000)::BIGINT // count(*) * 0.001, 2) AS mean_temperature_c
FROM (SELECT DISTINCT * FROM temperature_readings)
WHERE temperature_c IS NOT NULL AND created_at <= recorded_at + to_hours(48) GROUP BY ALL
