-- The greatest row of each region in `lookup`.
SELECT *
FROM lookup
QUALIFY 1 = row_number() OVER (
    PARTITION BY region
    ORDER BY macro_region DESC, risk_segment DESC, ingest_timestamp DESC, ingest_date DESC,
             source_system DESC, ingest_type DESC, source_file DESC)
