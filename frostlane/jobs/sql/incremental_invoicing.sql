WITH bills AS (
    SELECT shipment_id, agreed_revenue, actual_delivery_at::DATE AS delivered_on,
           (SELECT ifnull(max(invoice_id), 0) FROM invoices)
           + row_number() OVER (ORDER BY shipment_id) AS invoice_id
    FROM shipments ANTI JOIN invoices USING (shipment_id) WHERE delivered_on IS NOT NULL
)
SELECT invoice_id, printf('INV-%07d', invoice_id) AS invoice_number, shipment_id,
       delivered_on + 1 AS invoice_date, delivered_on + 31 AS due_date, agreed_revenue AS amount,
       if(due_date < '2026-07-16', 'OVERDUE', 'PENDING') AS payment_status
FROM bills
