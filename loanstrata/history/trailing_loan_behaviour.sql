SELECT DISTINCT loan_id, event_time,
       count(*) OVER period AS events,
       count(*) FILTER (WHERE days_past_due > 30) OVER period AS default_events,
       max(days_past_due) OVER period AS max_dpd,
       max(outstanding_balance) OVER period AS max_balance,
       max(event_time) OVER (in_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
           AS previous_time
FROM {{ loan_timeline }}
WINDOW in_time AS (PARTITION BY loan_id ORDER BY event_time),
       period AS (PARTITION BY loan_id ORDER BY epoch_us(event_time) RANGE 90 * 86400000000 - 1 PRECEDING)
