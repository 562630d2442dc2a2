WITH files AS (FROM landing_event_files),
     records AS (
    SELECT row_number() OVER (ORDER BY arrived_at, source_file, line) - 1 AS number,
           map_from_entries(list((column_name, value))) AS fields
    FROM {{ landed_cells }}
    JOIN files ON file_name = source_file
    GROUP BY arrived_at, source_file, line
)
SELECT number // 500 AS batch_id, number % 500 AS position,
       'credit_events_batch_' || (number // 500) || '_20260202T060000.csv' AS batch_label,
       fields['event_id'] AS event_id, fields['loan_id'] AS loan_id, fields['customer_id'] AS customer_id,
       fields['event_time'] AS event_time, fields['region'] AS region,
       fields['principal_amount'] AS principal_amount, fields['installment_amount'] AS installment_amount,
       fields['outstanding_balance'] AS outstanding_balance, fields['interest_rate'] AS interest_rate,
       fields['days_past_due'] AS days_past_due, fields['term_months'] AS term_months
FROM records
