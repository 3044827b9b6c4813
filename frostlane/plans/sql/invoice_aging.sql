SELECT invoice_id, invoice_number, shipment_id, amount, payment_status, due_date,
       DATE '2026-07-16' AS as_of_date,
       if(payment_status = 'PAID', 'PAID',
          ['CURRENT', '1-30 DAYS', '31-60 DAYS', '61-90 DAYS', '90+ DAYS']
          [1 + least(greatest(ceil((as_of_date - due_date) / 30), 0), 4)::INT]) AS aging_bucket
FROM invoices
