-- The types are those that inference gives on the sample extracts.
SELECT DISTINCT
       max(as_integer) FILTER (WHERE column_name = 'event_id') AS event_id,
       max(as_integer) FILTER (WHERE column_name = 'loan_id') AS loan_id,
       max(as_integer) FILTER (WHERE column_name = 'customer_id') AS customer_id,
       max(as_time) FILTER (WHERE column_name = 'event_time') AS event_time,
       max(as_text) FILTER (WHERE column_name = 'region') AS region,
       max(as_number) FILTER (WHERE column_name = 'principal_amount') AS principal_amount,
       max(as_number) FILTER (WHERE column_name = 'installment_amount') AS installment_amount,
       max(as_number) FILTER (WHERE column_name = 'outstanding_balance') AS outstanding_balance,
       max(as_number) FILTER (WHERE column_name = 'interest_rate') AS interest_rate,
       max(as_integer) FILTER (WHERE column_name = 'days_past_due') AS days_past_due,
       max(as_integer) FILTER (WHERE column_name = 'term_months') AS term_months,
       max(as_text) FILTER (WHERE column_name = 'branch_code') AS branch_code,
       max(as_time) FILTER (WHERE column_name = 'next_due') AS next_due,
       max(as_time) FILTER (WHERE column_name = 'fecha_pago') AS fecha_pago,
       max(as_text) FILTER (WHERE column_name = 'last_contact') AS last_contact,
       max(as_boolean) FILTER (WHERE column_name = 'auto_debit') AS auto_debit,
       max(as_text) FILTER (WHERE column_name = 'comments') AS comments,
       max(as_text) FILTER (WHERE column_name = 'filler') AS filler,
       ingest_timestamp, ingest_date, source_system, ingest_type, source_file
FROM {{ bronze_cells }}
GROUP BY line, ingest_timestamp, ingest_date, source_system, ingest_type, source_file
HAVING NOT bool_and(is_blank)
