WITH migrated AS (
    SELECT 'shipments' AS table_name, 'SYNTHETIC_GENERATOR' AS source FROM shipments
    UNION ALL
    SELECT 'shipment_feed', coalesce(source_system, '') FROM shipment_feed
)
SELECT table_name, count(source) AS row_count,
       count(*) FILTER (source = 'SYNTHETIC_GENERATOR') AS default_rows,
       count(*) FILTER (source = 'TMS') AS tms_rows, count(*) FILTER (source = 'EDI') AS edi_rows,
       count(*) FILTER (source = 'MANUAL') AS manual_rows,
       row_count - default_rows - tms_rows - edi_rows - manual_rows AS invalid_rows,
       if(invalid_rows = 0, 'APPLIED', 'REFUSED') AS result
FROM (VALUES ('shipments'), ('shipment_feed')) names(table_name)
    LEFT JOIN migrated USING (table_name)
GROUP BY table_name
