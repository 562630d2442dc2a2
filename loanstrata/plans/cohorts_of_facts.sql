-- The cohort mart of the `facts` and the regions in `lookup`.
SELECT cohort_month, macro_region, risk_segment,
       count(DISTINCT loan_id) AS loans,
       coalesce(sum(outstanding_balance), 0) AS total_balance,
       coalesce(sum(balance_at_risk), 0) AS balance_at_risk,
       avg(days_past_due) AS avg_dpd,
       avg(is_in_default::INTEGER) AS default_rate
FROM {{ enriched_facts }}
GROUP BY ALL
