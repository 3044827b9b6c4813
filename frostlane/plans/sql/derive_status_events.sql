WITH orders AS (
    SELECT DISTINCT *, scheduled_pickup_at AS planned, planned + to_hours(transit_hours) AS due
    FROM bookings
), events(shipment_id, stage, status, status_time, notes) AS (
    SELECT booking_id, 1, 'CREATED', planned - to_hours(72), 'Order booked' FROM orders
    UNION ALL
    SELECT booking_id, 2, 'ASSIGNED', planned - to_hours(48), 'Crew set' FROM orders
    WHERE driver_id IS NOT NULL
    UNION ALL
    SELECT booking_id, 3, 'PICKED_UP', actual_pickup_at, 'Loaded at the origin' FROM orders
    UNION ALL
    SELECT booking_id, 4, 'IN_TRANSIT', actual_pickup_at + to_hours(1), 'On the road' FROM orders
    UNION ALL
    SELECT booking_id, 5, 'DELAYED', due + to_hours(1), 'Arrived behind schedule' FROM orders
    WHERE actual_delivery_at > due
    UNION ALL
    SELECT booking_id, 5, 'DELAYED', due + to_hours(1), 'Overdue; chase it' FROM orders
    WHERE actual_pickup_at IS NOT NULL AND actual_delivery_at IS NULL AND due::DATE < '2026-07-01'
    UNION ALL
    SELECT booking_id, 6, 'DELIVERED', actual_delivery_at, 'Handed over' FROM orders
    UNION ALL
    SELECT booking_id, 7, 'CANCELLED', planned - to_hours(24), 'Order withdrawn' FROM orders
    WHERE cancelled
), blocks AS (
    SELECT booking_id AS shipment_id, row_number() OVER (ORDER BY booking_id) - 1 AS id_block
    FROM orders
)
SELECT id_block * 8 + stage AS status_id, * EXCLUDE (stage, id_block)
FROM events JOIN blocks USING (shipment_id) WHERE status_time IS NOT NULL
