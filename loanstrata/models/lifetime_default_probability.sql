WITH RECURSIVE states AS (
    SELECT loan_id, month, region,
           CASE WHEN days_past_due > 30 THEN 'default' WHEN outstanding_balance = 0 THEN 'closed'
                WHEN days_past_due > 0 THEN 'late' ELSE 'current' END AS state
    FROM {{ loan_timeline }}
    WHERE days_past_due >= 0
    QUALIFY step = max(step) OVER (PARTITION BY loan_id, month)
), moves AS (
    SELECT a.region, a.state, b.state AS next_state,
           count(*) / sum(count(*)) OVER (PARTITION BY a.region, a.state) AS chance
    FROM states a
    JOIN states b ON a.loan_id = b.loan_id AND b.month = a.month + 1
    WHERE a.state IN ('current', 'late')
    GROUP BY a.region, a.state, b.state
), walk AS (
    SELECT DISTINCT region, state AS start_state, 0::BIGINT AS horizon, state, 1::DOUBLE AS chance FROM moves
    UNION ALL
    SELECT w.region, start_state, horizon + 1, coalesce(next_state, w.state), sum(w.chance * coalesce(m.chance, 1))
    FROM walk w
    LEFT JOIN moves m ON w.region IS NOT DISTINCT FROM m.region AND w.state = m.state
    WHERE horizon < 60
    GROUP BY ALL
)
SELECT region, start_state, horizon, sum(if(state = 'default', chance, 0)) AS default_probability
FROM walk
WHERE horizon > 0
GROUP BY ALL
