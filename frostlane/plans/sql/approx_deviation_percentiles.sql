WITH cells AS (
    SELECT cargo_type, date_trunc('month', recorded_at)::DATE AS recorded_month, count(*) AS n,
           list_sort(list(abs(temperature_c - required_temperature_c)::DOUBLE)) AS deviations
    FROM temperature_readings JOIN shipments USING (shipment_id)
    WHERE temperature_c - required_temperature_c IS NOT NULL GROUP BY ALL
)
SELECT cargo_type, recorded_month, n AS reading_count, deviations[(n * 50 + 99) // 100] AS p50_c,
       deviations[(n * 95 + 99) // 100] AS p95_c, deviations[(n * 99 + 99) // 100] AS p99_c
FROM cells
