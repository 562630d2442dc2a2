SELECT event_id, count(*) AS row_count, count(DISTINCT source_file) AS source_files,
       count(DISTINCT (loan_id, customer_id, event_time, region, principal_amount, installment_amount,
                       outstanding_balance, interest_rate, days_past_due, term_months)) AS versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT [loan_id]) > 1 THEN 'loan_id' END,
           CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
           CASE WHEN count(DISTINCT [event_time]) > 1 THEN 'event_time' END,
           CASE WHEN count(DISTINCT [region]) > 1 THEN 'region' END,
           CASE WHEN count(DISTINCT [principal_amount]) > 1 THEN 'principal_amount' END,
           CASE WHEN count(DISTINCT [installment_amount]) > 1 THEN 'installment_amount' END,
           CASE WHEN count(DISTINCT [outstanding_balance]) > 1 THEN 'outstanding_balance' END,
           CASE WHEN count(DISTINCT [interest_rate]) > 1 THEN 'interest_rate' END,
           CASE WHEN count(DISTINCT [days_past_due]) > 1 THEN 'days_past_due' END,
           CASE WHEN count(DISTINCT [term_months]) > 1 THEN 'term_months' END) AS differing_columns,
       min(ingest_timestamp) AS first_ingest, max(ingest_timestamp) AS last_ingest
FROM credit_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
