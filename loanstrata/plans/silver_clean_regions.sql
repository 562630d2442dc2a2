WITH cleaned AS (
    SELECT nullif(regexp_replace(COLUMNS('^(region|macro_region|risk_segment)$'),
                                 '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'nan') AS '\1',
           ingest_timestamp, ingest_date, source_system, ingest_type, source_file
    FROM bronze_regions
)
SELECT DISTINCT *
FROM cleaned
WHERE region NOT IN ('', 'None') OR macro_region NOT IN ('', 'None') OR risk_segment NOT IN ('', 'None')
