SELECT actual_delivery_at, agreed_revenue, estimated_cost
FROM shipments WHERE year(actual_delivery_at) >= 2026 AND customer_id = 42
ORDER BY ALL
