WITH monitored AS (
    SELECT shipment_id, bool_or(abs(temperature_c - required_temperature_c) > 3) AS left_band
    FROM temperature_readings JOIN shipments USING (shipment_id) GROUP BY ALL
)
SELECT vehicle_id, count(shipment_id) AS shipment_count,
       round(100000 * count(*) FILTER (actual_delivery_at <= scheduled_delivery_at)
             // nullif(count(actual_delivery_at), 0) * 0.001, 2) AS on_time_pct,
       count(required_temperature_c) FILTER (NOT refrigerated) AS uncooled_loads,
       count(left_band) AS monitored_shipments, count(*) FILTER (left_band) AS excursion_shipments,
       round(100000 * excursion_shipments // nullif(monitored_shipments, 0) * 0.001, 2)
           AS excursion_pct
FROM vehicles LEFT JOIN shipments USING (vehicle_id) LEFT JOIN monitored USING (shipment_id)
GROUP BY vehicle_id
