WITH events AS (
    SELECT shipment_id, status_time, arg_max(status, status_id) AS status
    FROM shipment_status_history GROUP BY ALL
), readings AS (
    SELECT DISTINCT reading_id, shipment_id, recorded_at,
           abs(temperature_c - required_temperature_c) > 3 AS outside
    FROM temperature_readings JOIN shipments USING (shipment_id) WHERE outside IS NOT NULL
)
SELECT coalesce(e.status, 'NO_EVENT') AS status, count(*) AS reading_count,
       count(*) FILTER (outside) AS excursion_readings,
       count(DISTINCT r.shipment_id) FILTER (outside) AS excursion_shipments,
       round(100000 * excursion_readings // reading_count * 0.001, 2) AS excursion_pct
FROM readings r ASOF LEFT JOIN events e
  ON e.shipment_id = r.shipment_id AND r.recorded_at >= e.status_time
GROUP BY 1
