SELECT shipment_id, due_date, amount, payment_status
FROM invoices WHERE due_date < DATE '2025-04-01' AND payment_status IN ('PENDING', 'OVERDUE')
ORDER BY due_date, shipment_id, amount, payment_status
LIMIT 50
