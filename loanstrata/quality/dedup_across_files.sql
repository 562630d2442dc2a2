SELECT *, count(*) OVER same_payload AS copies
FROM credit_events
WINDOW same_payload AS (
    PARTITION BY event_id, loan_id, customer_id, event_time, region, principal_amount, installment_amount,
                 outstanding_balance, interest_rate, days_past_due, term_months)
QUALIFY 1 = row_number() OVER (
    same_payload ORDER BY ingest_timestamp, ingest_date, source_system, ingest_type, source_file)
