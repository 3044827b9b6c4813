WITH flows AS (
    SELECT [a.country, a.province_state] AS origin, [b.country, b.province_state] AS destination,
           count(*) AS loads, sum(agreed_revenue) AS revenue,
           count(actual_delivery_at) AS delivered,
           count(*) FILTER (actual_delivery_at <= scheduled_delivery_at) AS on_time
    FROM shipments JOIN locations a ON a.location_id = origin_location_id
                   JOIN locations b ON b.location_id = destination_location_id
    GROUP BY ALL
)
SELECT f.origin[1] AS origin_country, f.origin[2] AS origin_province_state,
       f.destination[1] AS destination_country, f.destination[2] AS destination_province_state,
       f.loads AS shipment_count, coalesce(back.loads, 0) AS return_count,
       f.revenue AS total_revenue,
       round(100000 * f.on_time // nullif(f.delivered, 0) * 0.001, 2) AS on_time_pct
FROM flows f LEFT JOIN flows back ON back.origin = f.destination AND back.destination = f.origin
