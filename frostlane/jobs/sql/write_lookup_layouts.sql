SELECT 'idx_status_latest' AS layout_name, count(*) AS row_count,
       count(DISTINCT shipment_id) AS lookup_rows
FROM shipment_status_history
UNION ALL
SELECT 'idx_shipments_open_schedule', count(*),
       count(*) FILTER (scheduled_delivery_at::DATE < '2026-07-16')
FROM shipments WHERE actual_delivery_at IS NULL
UNION ALL
SELECT 'idx_invoices_outstanding_due', count(*), count(*) FILTER (due_date < '2025-04-01')
FROM invoices WHERE payment_status IN ('PENDING', 'OVERDUE')
UNION ALL
SELECT 'idx_shipments_customer_delivery', count(*),
       count(*) FILTER (customer_id = 42 AND year(actual_delivery_at) >= 2026)
FROM shipments WHERE actual_delivery_at IS NOT NULL
