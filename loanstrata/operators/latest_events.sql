-- The latest of the `facts` of each loan. An event without a time counts as the latest.
SELECT *
FROM facts
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id
    ORDER BY event_time DESC NULLS FIRST, event_id DESC, ingest_timestamp DESC, customer_id DESC, region DESC,
             principal_amount DESC, installment_amount DESC, outstanding_balance DESC, interest_rate DESC,
             days_past_due DESC, term_months DESC, ingest_date DESC, source_system DESC, ingest_type DESC,
             source_file DESC)
