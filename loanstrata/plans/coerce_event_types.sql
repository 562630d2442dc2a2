WITH parsed AS (SELECT *, if(contains(value, ','), NULL, as_number) AS as_plain FROM {{ bronze_cells }})
SELECT max(value) FILTER (WHERE column_name = 'event_id') AS event_id,
       source_file,
       max(as_time) FILTER (WHERE column_name = 'event_time') AS event_time,
       max(as_plain) FILTER (WHERE column_name = 'principal_amount') AS principal_amount,
       max(as_plain) FILTER (WHERE column_name = 'installment_amount') AS installment_amount,
       max(as_plain) FILTER (WHERE column_name = 'outstanding_balance') AS outstanding_balance,
       max(as_plain) FILTER (WHERE column_name = 'interest_rate') AS interest_rate,
       max(as_plain) FILTER (WHERE column_name = 'days_past_due') AS days_past_due,
       max(as_plain) FILTER (WHERE column_name = 'term_months') AS term_months
FROM parsed
GROUP BY line, source_file
