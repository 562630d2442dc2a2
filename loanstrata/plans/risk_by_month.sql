SELECT cohort_month, row_number() OVER (ORDER BY cohort_month) AS position,
       coalesce(sum(balance_at_risk), 0) AS balance_at_risk
FROM {{ enriched_events }}
GROUP BY cohort_month
