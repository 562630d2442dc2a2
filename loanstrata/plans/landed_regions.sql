-- The landed regions as Silver holds them.
WITH files AS (FROM landing_region_files), cells AS {{ landed_cells }}
SELECT DISTINCT
       max(as_text) FILTER (WHERE column_name = 'region') AS region,
       max(as_text) FILTER (WHERE column_name = 'macro_region') AS macro_region,
       max(as_text) FILTER (WHERE column_name = 'risk_segment') AS risk_segment,
       TIMESTAMP '2026-02-02 06:00:00' AS ingest_timestamp, DATE '2026-02-02' AS ingest_date,
       'region_reference' AS source_system, 'DIMENSION' AS ingest_type, source_file
FROM {{ parsed_cells }}
GROUP BY source_file, line
HAVING NOT bool_and(is_blank)
