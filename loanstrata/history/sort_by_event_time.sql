SELECT row_number() OVER (ORDER BY event_time, event_id, loan_id) AS position, event_time, event_id, loan_id
FROM credit_events
