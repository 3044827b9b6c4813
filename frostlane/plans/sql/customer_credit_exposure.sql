WITH bills AS (
    SELECT customer_id, customer_name, amount, invoice_date, due_date,
           payment_status IN ('PENDING', 'OVERDUE') AS is_open,
           is_open AND due_date < '2026-07-16' AS past_due,
           if(payment_status = 'PAID', paid_at::DATE, NULL) AS paid_on
    FROM invoices JOIN shipments USING (shipment_id) JOIN customers USING (customer_id)
)
SELECT customer_id, customer_name, sum(if(is_open, amount, 0)) AS open_amount,
       sum(if(past_due, amount, 0)) AS past_due_amount,
       min(due_date) FILTER (past_due) AS oldest_due_date, count(paid_on) AS paid_invoices,
       round(1000 * sum(paid_on - invoice_date)::BIGINT // nullif(paid_invoices, 0) * 0.001, 2)
           AS average_days_to_pay,
       round(100000 * count(*) FILTER (paid_on > due_date) // nullif(paid_invoices, 0) * 0.001, 2)
           AS paid_late_pct
FROM bills GROUP BY customer_id, customer_name
