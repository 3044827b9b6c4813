WITH trips AS (
    SELECT vehicle_id, shipment_id, actual_pickup_at AS starts, actual_delivery_at AS ends
    FROM shipments WHERE ends > starts
)
SELECT vehicle_id, a.shipment_id AS first_shipment_id, b.shipment_id AS second_shipment_id,
       greatest(a.starts, b.starts) AS overlap_start, least(a.ends, b.ends) AS overlap_end
FROM trips a JOIN trips b USING (vehicle_id)
WHERE a.shipment_id < b.shipment_id AND a.starts < b.ends AND b.starts < a.ends
