WITH notified AS (
    SELECT *, payment_status IN ('PENDING', 'OVERDUE') AS is_open,
           (SELECT min(paid_at) FROM payment_notices n WHERE n.shipment_id = i.shipment_id)
               AS settled
    FROM invoices i
)
SELECT invoice_id, shipment_id, payment_status AS previous_status,
       CASE WHEN is_open IS NOT TRUE THEN payment_status WHEN settled IS NOT NULL THEN 'PAID'
            WHEN due_date < '2026-07-16' THEN 'OVERDUE' ELSE 'PENDING' END AS payment_status,
       if(is_open, settled, paid_at) AS paid_at
FROM notified
