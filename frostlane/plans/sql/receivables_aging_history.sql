WITH month_ends AS (
    SELECT last_day(DATE '2025-01-01' + to_months(range::INT)) AS as_of_date FROM range(18)
)
SELECT as_of_date,
       if(paid_at::DATE <= as_of_date, 'PAID',
          ['CURRENT', '1-30 DAYS', '31-60 DAYS', '61-90 DAYS', '90+ DAYS']
          [1 + least(greatest(ceil((as_of_date - due_date) / 30), 0), 4)::INT]) AS aging_bucket,
       count(*) AS invoice_count, sum(amount) AS total_amount
FROM month_ends JOIN invoices ON invoice_date <= as_of_date GROUP BY ALL
