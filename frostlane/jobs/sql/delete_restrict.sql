WITH named_customers AS (
    SELECT DISTINCT request_id, customer_id FROM delete_requests JOIN customers USING (customer_id)
), named_locations AS (
    SELECT DISTINCT request_id, location_id FROM delete_requests JOIN locations USING (location_id)
), named_shipments AS (
    SELECT DISTINCT request_id, shipment_id FROM delete_requests JOIN shipments USING (shipment_id)
), found(request_id, what) AS (
    SELECT request_id, NULL FROM delete_requests
    UNION ALL SELECT request_id, 'key' FROM named_customers
    UNION ALL SELECT request_id, 'key' FROM named_locations
    UNION ALL SELECT request_id, 'key' FROM named_shipments
    UNION ALL SELECT request_id, 'customer' FROM named_customers JOIN shipments USING (customer_id)
    UNION ALL SELECT request_id, 'location'
              FROM named_locations JOIN shipments ON location_id = origin_location_id
    UNION ALL SELECT request_id, 'location'
              FROM named_locations JOIN shipments ON location_id = destination_location_id
    UNION ALL SELECT request_id, 'invoice' FROM named_shipments JOIN invoices USING (shipment_id)
)
SELECT request_id, count(*) FILTER (what = 'key') AS existing_keys,
       count(*) FILTER (what = 'customer') AS customer_references,
       count(*) FILTER (what = 'location') AS location_references,
       count(*) FILTER (what = 'invoice') AS invoice_references,
       if(count(what) > existing_keys, 'REFUSED', 'ALLOWED') AS outcome
FROM found GROUP BY request_id
