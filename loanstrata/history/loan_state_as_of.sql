WITH earlier AS (FROM {{ loan_timeline }} WHERE event_time < TIMESTAMP '2025-07-01'),
     today AS (FROM earlier QUALIFY step = max(step) OVER (PARTITION BY loan_id)),
     known AS (
    FROM earlier
    WHERE ingest_timestamp < TIMESTAMP '2025-07-01'
    QUALIFY step = max(step) OVER (PARTITION BY loan_id)
)
SELECT loan_id, t.event_id, t.event_time, t.outstanding_balance, t.days_past_due,
       k.event_id AS known_event_id, k.event_time AS known_event_time,
       k.outstanding_balance AS known_outstanding_balance, k.days_past_due AS known_days_past_due,
       (t.event_id, t.event_time, t.outstanding_balance, t.days_past_due) IS DISTINCT FROM
       (k.event_id, k.event_time, k.outstanding_balance, k.days_past_due) AS restated
FROM today t
LEFT JOIN known k USING (loan_id)
