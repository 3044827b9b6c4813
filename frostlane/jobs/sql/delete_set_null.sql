WITH marked AS (
    SELECT shipment_id, driver_id, vehicle_id,
           (driver_id IN (SELECT driver_id FROM drivers JOIN delete_requests USING (driver_id)))
               IS TRUE AS driver_cleared,
           (vehicle_id IN (SELECT vehicle_id FROM vehicles JOIN delete_requests USING (vehicle_id)))
               IS TRUE AS vehicle_cleared
    FROM shipments
)
SELECT * REPLACE (if(driver_cleared, NULL, driver_id) AS driver_id,
                  if(vehicle_cleared, NULL, vehicle_id) AS vehicle_id)
FROM marked WHERE driver_cleared OR vehicle_cleared
