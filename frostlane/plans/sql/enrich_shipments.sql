SELECT DISTINCT booking_id AS shipment_id,
       'SHP-' || lpad(booking_id::TEXT, greatest(length(booking_id::TEXT), 7)::INT, '0')
           AS reference_number,
       customer_id, driver_id, vehicle_id, origin_location_id, destination_location_id,
       scheduled_pickup_at, actual_pickup_at,
       scheduled_pickup_at + to_hours(transit_hours) AS scheduled_delivery_at,
       actual_delivery_at, cargo_type,
       try_cast(round(weight_kg, 2) AS DECIMAL(10, 2)) AS weight_kg,
       try_cast(round(agreed_revenue, 2) AS DECIMAL(12, 2)) AS agreed_revenue,
       try_cast(round(estimated_cost, 2) AS DECIMAL(12, 2)) AS estimated_cost,
       MAP {'FRESH_PRODUCE': 4, 'FROZEN_FOOD': -18, 'DAIRY': 2, 'MEAT': -2}[cargo_type]
           ::DECIMAL(5, 2)
           AS required_temperature_c
FROM bookings
