SELECT coalesce(nullif(concat_ws(',', if(grouping(cohort_month) = 0, 'cohort_month', NULL),
                                      if(grouping(macro_region) = 0, 'macro_region', NULL),
                                      if(grouping(risk_segment) = 0, 'risk_segment', NULL)), ''), 'total') AS grain,
       cohort_month, macro_region, risk_segment,
       count(DISTINCT loan_id) AS loans,
       coalesce(sum(outstanding_balance), 0) AS total_balance,
       coalesce(sum(balance_at_risk), 0) AS balance_at_risk,
       avg(days_past_due) AS avg_dpd,
       avg(is_in_default::INTEGER) AS default_rate
FROM {{ enriched_events }}
GROUP BY CUBE (cohort_month, macro_region, risk_segment)
HAVING count(*) > 0
