-- What each ingest run says about each region, with blank values as nulls.
SELECT nullif(nullif(COLUMNS('^(region|macro_region|risk_segment)$'), ''), 'None') AS '\1', ingest_timestamp
FROM {{ silver_clean_regions }}
WHERE region NOT IN ('', 'None')
QUALIFY 1 = row_number() OVER (
    PARTITION BY region, ingest_timestamp
    ORDER BY nullif(nullif(macro_region, ''), 'None') DESC, nullif(nullif(risk_segment, ''), 'None') DESC)
