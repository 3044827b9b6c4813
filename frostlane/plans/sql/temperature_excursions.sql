WITH measured AS (
    SELECT shipment_id, reference_number, customer_name, cargo_type,
           required_temperature_c AS target_temperature_c, temperature_c,
           abs(temperature_c - required_temperature_c) AS deviation
    FROM temperature_readings JOIN shipments USING (shipment_id) JOIN customers USING (customer_id)
)
SELECT * EXCLUDE (temperature_c, deviation), count(*) AS total_readings,
       count(*) FILTER (deviation > 3) AS excursion_readings, max(deviation) AS maximum_deviation_c,
       min(temperature_c) AS minimum_temperature_c, max(temperature_c) AS maximum_temperature_c
FROM measured GROUP BY ALL HAVING excursion_readings > 0
ORDER BY maximum_deviation_c DESC, excursion_readings DESC, shipment_id
LIMIT 20
