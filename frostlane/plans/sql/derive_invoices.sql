WITH bills AS (
    SELECT row_number() OVER (ORDER BY shipment_id) AS invoice_id, shipment_id, agreed_revenue,
           actual_delivery_at::DATE AS delivered_on,
           (SELECT min(paid_at) FROM payment_notices n WHERE n.shipment_id = s.shipment_id)
               AS paid_at
    FROM shipments s WHERE delivered_on IS NOT NULL
)
SELECT invoice_id, printf('INV-%07d', invoice_id) AS invoice_number, shipment_id,
       delivered_on + 1 AS invoice_date, delivered_on + 31 AS due_date, agreed_revenue AS amount,
       if(paid_at IS NULL, if(due_date < '2026-07-16', 'OVERDUE', 'PENDING'), 'PAID')
           AS payment_status,
       paid_at
FROM bills
