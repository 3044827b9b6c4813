SELECT customer_id,
       (SELECT count(*) FROM shipments s WHERE s.customer_id = c.customer_id) AS shipment_rows,
       (SELECT count(*) FROM shipment_status_history JOIN shipments s USING (shipment_id)
        WHERE s.customer_id = c.customer_id) AS event_rows,
       (SELECT count(*) FROM temperature_readings JOIN shipments s USING (shipment_id)
        WHERE s.customer_id = c.customer_id) AS reading_rows,
       (SELECT count(*) FROM invoices JOIN shipments s USING (shipment_id)
        WHERE s.customer_id = c.customer_id) AS invoice_rows,
       (SELECT ifnull(sum(amount), 0) FROM invoices JOIN shipments s USING (shipment_id)
        WHERE s.customer_id = c.customer_id) AS invoiced_amount
FROM customers c
