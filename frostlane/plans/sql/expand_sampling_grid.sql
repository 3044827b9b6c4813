WITH trips AS (
    SELECT shipment_id, vehicle_id::TEXT AS unit, actual_pickup_at,
           epoch_us(scheduled_delivery_at) - epoch_us(actual_pickup_at) AS span,
           unnest(range(1, 16)) AS reading_no
    FROM shipments WHERE span IS NOT NULL AND required_temperature_c IS NOT NULL
)
SELECT shipment_id, reading_no,
       actual_pickup_at + to_microseconds(round(span * reading_no * 0.0625)::BIGINT) AS recorded_at,
       'SNS-' || lpad(unit, greatest(length(unit), 4)::INT, '0') AS sensor_id
FROM trips
