WITH files AS (FROM landing_event_files)
SELECT max(value) FILTER (WHERE column_name = 'event_id') AS event_id,
       max(value) FILTER (WHERE column_name = 'loan_id') AS loan_id,
       max(value) FILTER (WHERE column_name = 'customer_id') AS customer_id,
       max(value) FILTER (WHERE column_name = 'event_time') AS event_time,
       max(value) FILTER (WHERE column_name = 'region') AS region,
       max(value) FILTER (WHERE column_name = 'principal_amount') AS principal_amount,
       max(value) FILTER (WHERE column_name = 'installment_amount') AS installment_amount,
       max(value) FILTER (WHERE column_name = 'outstanding_balance') AS outstanding_balance,
       max(value) FILTER (WHERE column_name = 'interest_rate') AS interest_rate,
       max(value) FILTER (WHERE column_name = 'days_past_due') AS days_past_due,
       max(value) FILTER (WHERE column_name = 'term_months') AS term_months,
       TIMESTAMP '2026-02-02 06:00:00' AS ingest_timestamp, DATE '2026-02-02' AS ingest_date,
       'credit_events' AS source_system, 'FACT' AS ingest_type, source_file
FROM {{ landed_cells }}
GROUP BY source_file, line
