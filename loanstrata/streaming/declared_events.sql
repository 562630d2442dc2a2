-- The distinct events, under their declared types, among the cells of `parsed`.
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
       max(as_integer) FILTER (WHERE column_name = 'term_months') AS term_months
FROM parsed
WHERE column_name IN ('event_id', 'loan_id', 'customer_id', 'event_time', 'region', 'principal_amount',
                      'installment_amount', 'outstanding_balance', 'interest_rate', 'days_past_due',
                      'term_months')
GROUP BY source_file, line
HAVING NOT bool_and(is_blank)
