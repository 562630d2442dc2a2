SELECT loan_id, event_time AS last_seen,
       lead(event_time) OVER (PARTITION BY loan_id ORDER BY event_time) AS resumed_at,
       max(outstanding_balance) AS balance
FROM {{ loan_timeline }}
GROUP BY loan_id, event_time
QUALIFY balance > 0 AND coalesce(resumed_at, max(event_time) OVER ()) > event_time + INTERVAL 45 DAY
