SELECT count(*) AS total_shipments, count(actual_delivery_at) AS delivered_shipments,
       count(*) FILTER (late) AS late_deliveries,
       round(100000 * count(*) FILTER (NOT late) // nullif(delivered_shipments, 0) * 0.001, 2)
           AS on_time_delivery_pct
FROM (SELECT *, actual_delivery_at > scheduled_delivery_at AS late FROM shipments)
