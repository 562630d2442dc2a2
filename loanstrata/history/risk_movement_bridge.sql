WITH moves AS (
    SELECT snapshot_month, is_in_default, if(is_in_default, coalesce(outstanding_balance, 0), 0) AS risk,
           lag(is_in_default, 1, false) OVER in_time AS was_in_default, lag(risk, 1, 0) OVER in_time AS previous
    FROM {{ standing_states }}
    WINDOW in_time AS (PARTITION BY loan_id ORDER BY snapshot)
)
SELECT snapshot_month AS report_month,
       sum(previous) AS opening_risk,
       sum(if(was_in_default, 0, risk)) AS new_defaults,
       sum(if(is_in_default, 0, previous)) AS cures,
       sum(if(is_in_default AND was_in_default, greatest(risk - previous, 0), 0)) AS increases,
       sum(if(is_in_default AND was_in_default, greatest(previous - risk, 0), 0)) AS decreases,
       sum(risk) AS closing_risk
FROM moves
GROUP BY snapshot_month
