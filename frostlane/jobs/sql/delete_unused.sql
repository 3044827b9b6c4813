WITH blocked AS (
    SELECT request_id FROM delete_requests
    WHERE customer_id IN (SELECT customer_id FROM customers JOIN shipments USING (customer_id))
       OR location_id IN (SELECT location_id FROM locations JOIN shipments
                          ON location_id IN (origin_location_id, destination_location_id))
       OR shipment_id IN (SELECT shipment_id FROM shipments JOIN invoices USING (shipment_id))
), allowed AS (
    FROM delete_requests ANTI JOIN blocked USING (request_id)
)
SELECT 'customers' AS table_name, customer_id AS row_id
FROM customers SEMI JOIN allowed USING (customer_id)
UNION ALL
SELECT 'locations', location_id FROM locations SEMI JOIN allowed USING (location_id)
