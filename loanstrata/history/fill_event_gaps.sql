WITH repaired AS (
    SELECT event_id, loan_id, event_time,
           last_value(COLUMNS('^(customer_id|region|outstanding_balance|days_past_due)$') IGNORE NULLS)
               OVER (PARTITION BY loan_id ORDER BY step) AS '\1',
           list_count([customer_id::VARCHAR, region, outstanding_balance::VARCHAR, days_past_due::VARCHAR])
               AS given
    FROM {{ loan_timeline }}
)
SELECT * EXCLUDE (given),
       list_count([customer_id::VARCHAR, region, outstanding_balance::VARCHAR, days_past_due::VARCHAR]) - given
           AS filled
FROM repaired
