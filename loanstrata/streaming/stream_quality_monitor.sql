SELECT ingest_date, count(*) AS row_count,
       count(*) FILTER (WHERE days_past_due < 0) AS invalid_dpd,
       count(*) FILTER (WHERE outstanding_balance < 0) AS invalid_balance,
       count(*) FILTER (WHERE interest_rate < 0 OR interest_rate > 1) AS invalid_interest,
       count(*) - count(loan_id) AS null_loan_id,
       count(*) - count(customer_id) AS null_customer_id,
       count(*) - count(event_time) AS null_event_time,
       count(*) FILTER (WHERE sighting > 1) AS duplicate_rows
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_date) AS sighting FROM credit_events)
GROUP BY ingest_date
