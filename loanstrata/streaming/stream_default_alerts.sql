WITH points AS (
    FROM {{ loan_timeline }}
    WHERE days_past_due >= 0
    QUALIFY step = max(step) OVER (PARTITION BY loan_id, event_time)
)
SELECT loan_id, event_time, if(days_past_due > 30, 'entered', 'cured') AS alert,
       event_id, days_past_due, outstanding_balance
FROM points
QUALIFY (days_past_due > 30) <> (lag(days_past_due, 1, 0) OVER (PARTITION BY loan_id ORDER BY event_time) > 30)
