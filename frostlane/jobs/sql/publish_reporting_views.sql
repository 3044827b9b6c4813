SELECT 'vw_shipment_current_status' AS view_name, count(*) AS row_count,
       NULL::DECIMAL(22, 2) AS total_amount
FROM shipments SEMI JOIN shipment_status_history USING (shipment_id)
UNION ALL
SELECT 'vw_customer_delivery_performance', count(DISTINCT customer_id),
       sum(if(actual_delivery_at IS NULL, 0, agreed_revenue))
FROM customers LEFT JOIN shipments USING (customer_id)
UNION ALL
SELECT 'vw_invoice_aging', count(*), sum(amount) FROM invoices
