SELECT invoice_id, invoice_number, reference_number, customer_name, amount, due_date,
       date_diff('day', due_date, DATE '2026-07-16') AS days_overdue
FROM invoices JOIN shipments USING (shipment_id) JOIN customers USING (customer_id)
WHERE payment_status = 'OVERDUE'
ORDER BY days_overdue DESC, amount DESC, invoice_id
LIMIT 15
