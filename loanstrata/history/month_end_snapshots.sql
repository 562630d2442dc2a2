SELECT loan_id, snapshot_month, event_id, outstanding_balance, days_past_due, is_in_default,
       snapshot - month AS months_stale
FROM {{ standing_states }}
WHERE snapshot = month OR outstanding_balance IS DISTINCT FROM 0
