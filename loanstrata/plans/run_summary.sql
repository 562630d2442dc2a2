WITH counts(section, metric, value) AS (
    SELECT 'execution', 'micro_batches', count(DISTINCT ingest_date) FROM bronze_events
    UNION ALL SELECT 'execution', 'source_files', count(DISTINCT source_file) FROM bronze_events
    UNION ALL SELECT 'layers', 'bronze_rows', count(*) FROM bronze_events
    UNION ALL SELECT 'layers', 'silver_rows', count(*) FROM credit_events
    UNION ALL SELECT 'layers', 'quarantine_rows', count(*) FROM quarantined_events
    UNION ALL SELECT 'layers', 'gold_rows', count(DISTINCT [loan_id]) FROM credit_events
    UNION ALL SELECT 'quality', 'duplicate_rows', count(*) - count(DISTINCT [event_id]) FROM credit_events
    UNION ALL SELECT 'quality', 'invalid_dpd', count(*) FROM credit_events WHERE days_past_due < 0
    UNION ALL SELECT 'quality', 'invalid_balance', count(*) FROM credit_events WHERE outstanding_balance < 0
    UNION ALL SELECT 'quality', 'invalid_interest', count(*) FROM credit_events
              WHERE interest_rate < 0 OR interest_rate > 1
), nulls AS (
    UNPIVOT (SELECT COLUMNS('^(loan_id|customer_id|event_time)$') IS NULL AS '\1' FROM credit_events)
    ON COLUMNS(*) INTO NAME metric VALUE is_null
)
SELECT section, metric, value::DOUBLE AS value FROM counts
UNION ALL
SELECT 'null_pct', metric, coalesce(round_even(10000 * count_if(is_null) / nullif(count(is_null), 0), 0) / 100, 0)
FROM (VALUES ('loan_id'), ('customer_id'), ('event_time')) critical(metric)
LEFT JOIN nulls USING (metric)
GROUP BY metric
