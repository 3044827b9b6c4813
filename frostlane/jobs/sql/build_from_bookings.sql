WITH orders AS (
    SELECT DISTINCT *, scheduled_pickup_at AS planned, planned + to_hours(transit_hours) AS due,
        (due > planned AND (actual_delivery_at >= actual_pickup_at) IS NOT FALSE
         AND length(cargo_type) <= 80 AND origin_location_id <> destination_location_id
         AND round(weight_kg, 2) BETWEEN 0.01 AND 99999999.99
         AND round(agreed_revenue, 2) BETWEEN 0 AND 9999999999.99
         AND round(estimated_cost, 2) BETWEEN 0 AND 9999999999.99
         AND customer_id IN (SELECT customer_id FROM customers)
         AND origin_location_id IN (SELECT location_id FROM locations)
         AND destination_location_id IN (SELECT location_id FROM locations)
         AND (driver_id IS NULL OR driver_id IN (SELECT driver_id FROM drivers))
         AND (vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM vehicles))
        ) IS TRUE AS sound
    FROM bookings
), events AS (
    SELECT booking_id, unnest([
        planned - to_hours(72), if(driver_id IS NULL, NULL, planned - to_hours(48)),
        actual_pickup_at, actual_pickup_at + to_hours(1), actual_delivery_at,
        if(coalesce(actual_delivery_at > due,
                    actual_pickup_at IS NOT NULL AND due::DATE < '2026-07-01'),
           due + to_hours(1), NULL),
        if(cancelled, planned - to_hours(24), NULL)]) AS instant
    FROM orders WHERE sound
), samples AS (
    SELECT booking_id, actual_pickup_at,
           (epoch_us(due) - epoch_us(actual_pickup_at)) * unnest(range(1, 16)) * 0.0625 AS micros
    FROM orders
    WHERE sound AND actual_pickup_at IS NOT NULL
      AND cargo_type IN ('FRESH_PRODUCE', 'FROZEN_FOOD', 'DAIRY', 'MEAT')
), written(table_name, id, instant, amount) AS (
    SELECT 'shipments', booking_id, planned, round(agreed_revenue, 2) FROM orders WHERE sound
    UNION ALL
    SELECT 'rejected_bookings', booking_id, planned, NULL FROM orders WHERE NOT sound
    UNION ALL
    SELECT 'shipment_status_history', *, NULL FROM events WHERE instant IS NOT NULL
    UNION ALL
    SELECT 'sampling_grid', booking_id,
           actual_pickup_at + to_microseconds(round(micros)::BIGINT), NULL
    FROM samples
    UNION ALL
    SELECT 'invoices', booking_id, actual_delivery_at::DATE + 1, round(agreed_revenue, 2)
    FROM orders WHERE sound AND actual_delivery_at IS NOT NULL
    UNION ALL
    SELECT unnest(['shipments', 'rejected_bookings', 'shipment_status_history', 'sampling_grid',
                   'invoices']), NULL, NULL, NULL
)
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS shipment_count,
       min(instant) AS first_at, max(instant) AS last_at, sum(amount) AS total_amount
FROM written GROUP BY table_name
