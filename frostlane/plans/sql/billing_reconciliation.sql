WITH compared AS (
    SELECT shipment_id, count(agreed_revenue) > 0 AS known,
           count(actual_delivery_at) > 0 AS delivered, count(invoice_id) AS invoice_count,
           if(delivered, max(agreed_revenue), 0) AS expected_amount,
           coalesce(sum(amount), 0) AS billed_amount
    FROM shipments FULL JOIN invoices USING (shipment_id) GROUP BY shipment_id
)
SELECT shipment_id,
       CASE WHEN NOT known THEN 'UNKNOWN_SHIPMENT'
            WHEN invoice_count > 0 AND NOT delivered THEN 'PREMATURE'
            WHEN invoice_count = 0 AND delivered THEN 'MISSING'
            WHEN invoice_count > 1 THEN 'DUPLICATE'
            WHEN abs(billed_amount - expected_amount) > 0.01 THEN 'AMOUNT' END AS issue,
       invoice_count, expected_amount, billed_amount, billed_amount - expected_amount AS difference
FROM compared WHERE issue IS NOT NULL
