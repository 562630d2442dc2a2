WITH flagged AS (
    SELECT *, days_past_due < 0 AS bad_days, outstanding_balance < 0 AS bad_balance,
           interest_rate < 0 OR interest_rate > 1 AS bad_rate,
           loan_id IS NULL OR customer_id IS NULL OR event_time IS NULL AS incomplete,
           event_id IS NOT NULL AND ingest_timestamp > min(ingest_timestamp) OVER (PARTITION BY event_id) AS seen
    FROM credit_events
)
SELECT ingest_date, source_file, count(*) AS row_count,
       count(*) FILTER (WHERE bad_days) AS invalid_dpd,
       count(*) FILTER (WHERE bad_balance) AS invalid_balance,
       count(*) FILTER (WHERE bad_rate) AS invalid_interest,
       count(*) FILTER (WHERE incomplete) AS null_critical,
       count(*) FILTER (WHERE bad_days OR bad_balance OR bad_rate OR incomplete) AS failed_rows,
       round_even(10000 * failed_rows / row_count, 0) / 100 AS failed_pct,
       count(*) - count(DISTINCT [event_id]) AS repeated_in_file,
       count(*) FILTER (WHERE seen) AS seen_before
FROM flagged
GROUP BY ingest_date, source_file
