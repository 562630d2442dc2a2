-- The loans that the predictions score, with their status at the cutoff and what became of them.
WITH timeline AS {{ loan_timeline }},
     states AS (
    FROM timeline
    WHERE event_time < TIMESTAMP '2025-10-01'
    QUALIFY step = max(step) OVER (PARTITION BY loan_id)
), afterwards AS (
    FROM timeline
    WHERE event_time >= TIMESTAMP '2025-10-01' AND event_time < TIMESTAMP '2025-10-01' + INTERVAL 90 DAY
)
SELECT loan_id, coalesce(days_past_due > 30, false) AS is_in_default,
       loan_id IN (SELECT loan_id FROM afterwards WHERE days_past_due > 30) AS defaulted,
       loan_id IN (SELECT loan_id FROM afterwards WHERE days_past_due BETWEEN 0 AND 30) AS cured
FROM states
WHERE event_time >= TIMESTAMP '2025-10-01' - INTERVAL 45 DAY AND outstanding_balance > 0
