WITH samples AS (
    SELECT *, date_trunc('month', recorded_at)::DATE AS recorded_month FROM temperature_readings
    QUALIFY row_number() OVER (PARTITION BY shipment_id, sensor_id, recorded_at
        ORDER BY reading_id) = 1
)
SELECT recorded_month, if(year(recorded_month) >= 2026, 'RAW', 'DAILY') AS tier,
       if(tier = 'RAW', count(*), count(DISTINCT (shipment_id, sensor_id, recorded_at::DATE)))
           AS stored_rows,
       count(*) AS sample_count, min(temperature_c) AS minimum_temperature_c,
       max(temperature_c) AS maximum_temperature_c,
       round((sum(temperature_c) * 1000)::BIGINT // nullif(count(temperature_c), 0) * 0.001, 2)
           AS mean_temperature_c
FROM samples GROUP BY recorded_month
