WITH banded AS (
    SELECT amount, if(payment_status = 'PAID', 1,
                      2 + least(greatest(ceil((DATE '2026-07-16' - due_date) / 30), 0), 4)::INT)
                          AS band
    FROM invoices
)
SELECT ['PAID', 'CURRENT', '1-30 DAYS', '31-60 DAYS', '61-90 DAYS', '90+ DAYS'][band]
       AS aging_bucket,
       count(*) AS invoice_count, sum(amount) AS total_amount,
       round((total_amount * 1000)::BIGINT // invoice_count * 0.001, 2) AS average_invoice_amount
FROM banded GROUP BY band
ORDER BY band
