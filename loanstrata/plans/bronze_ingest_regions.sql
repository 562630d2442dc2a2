WITH files AS (FROM landing_region_files)
SELECT max(value) FILTER (WHERE column_name = 'region') AS region,
       max(value) FILTER (WHERE column_name = 'macro_region') AS macro_region,
       max(value) FILTER (WHERE column_name = 'risk_segment') AS risk_segment,
       TIMESTAMP '2026-02-02 06:00:00' AS ingest_timestamp, DATE '2026-02-02' AS ingest_date,
       'region_reference' AS source_system, 'DIMENSION' AS ingest_type, source_file
FROM {{ landed_cells }}
GROUP BY source_file, line
