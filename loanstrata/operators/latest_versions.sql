-- Of the `facts` with each event id, the one that was ingested last.
SELECT *
FROM facts
WHERE event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingest_timestamp DESC, loan_id DESC, customer_id DESC, event_time DESC, region DESC,
             principal_amount DESC, installment_amount DESC, outstanding_balance DESC, interest_rate DESC,
             days_past_due DESC, term_months DESC, ingest_date DESC, source_system DESC, ingest_type DESC,
             source_file DESC)
