WITH trips AS (
    SELECT shipment_id, required_temperature_c, actual_pickup_at,
           epoch_us(scheduled_delivery_at) - epoch_us(actual_pickup_at) AS span,
           unnest(range(1, 16)) AS reading_no
    FROM shipments WHERE span IS NOT NULL AND required_temperature_c IS NOT NULL
), grid AS (
    SELECT *, actual_pickup_at + to_microseconds(round(span * reading_no * 0.0625)::BIGINT)
           AS grid_at
    FROM trips
), readings AS (
    SELECT shipment_id, recorded_at, min(reading_id) AS reading_id,
           arg_min(temperature_c, reading_id) AS temperature_c
    FROM temperature_readings WHERE temperature_c IS NOT NULL GROUP BY ALL
)
SELECT g.shipment_id, reading_no, grid_at, reading_id, temperature_c,
       abs(temperature_c - required_temperature_c) > 3 AS is_excursion
FROM grid g ASOF LEFT JOIN readings r ON r.shipment_id = g.shipment_id AND grid_at >= recorded_at
