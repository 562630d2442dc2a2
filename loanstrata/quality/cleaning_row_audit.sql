WITH delivered AS (
    SELECT 'bronze_events' AS table_name, ingest_date, source_file, bool_and(is_blank) AS is_blank
    FROM {{ bronze_cells }}
    GROUP BY line, ingest_date, source_file
    UNION ALL
    SELECT 'bronze_regions', ingest_date, source_file,
           list_bool_and([regexp_full_match(coalesce(cell, ''), '[\pZ\t-\r\x85]*(nan|None)?[\pZ\t-\r\x85]*')
                          FOR cell IN [region, macro_region, risk_segment, notes]])
    FROM bronze_regions
), kept AS (
    SELECT 'bronze_events' AS table_name, ingest_date, count(*) AS kept FROM {{ silver_clean_events }} GROUP BY ALL
    UNION ALL
    SELECT 'bronze_regions', ingest_date, count(*) FROM {{ silver_clean_regions }} GROUP BY ALL
)
SELECT table_name, ingest_date, count(DISTINCT source_file) AS source_files, count(*) AS rows_before,
       count(*) FILTER (WHERE is_blank) AS blank_rows,
       count(*) FILTER (WHERE NOT is_blank) - coalesce(kept, 0) AS duplicate_rows,
       coalesce(kept, 0) AS rows_after
FROM delivered
LEFT JOIN kept USING (table_name, ingest_date)
GROUP BY table_name, ingest_date, kept
