SELECT *,
       concat_ws(',',
           CASE WHEN days_past_due < 0 THEN 'invalid_dpd' END,
           CASE WHEN outstanding_balance < 0 THEN 'invalid_balance' END,
           CASE WHEN interest_rate < 0 OR interest_rate > 1 THEN 'invalid_interest' END,
           CASE WHEN loan_id IS NULL THEN 'null_loan_id' END,
           CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
           CASE WHEN event_time IS NULL THEN 'null_event_time' END) AS reasons
FROM credit_events
WHERE reasons <> ''
