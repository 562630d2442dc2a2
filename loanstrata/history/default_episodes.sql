WITH marked AS (
    SELECT *, lead(event_time) OVER in_time AS next_time,
           days_past_due > 30 AND lag(days_past_due, 1, 0) OVER in_time <= 30 AS is_start
    FROM {{ loan_timeline }}
    WHERE days_past_due >= 0
    WINDOW in_time AS (PARTITION BY loan_id ORDER BY step)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE is_start) OVER (PARTITION BY loan_id ORDER BY step) AS episode
    FROM marked
    WHERE days_past_due > 30
)
SELECT loan_id, episode, min(event_time) AS started_at, last(next_time ORDER BY step) AS cured_at,
       count(*) AS events, max(days_past_due) AS max_dpd, max(outstanding_balance) AS peak_balance
FROM numbered
GROUP BY loan_id, episode
