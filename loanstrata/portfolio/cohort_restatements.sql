WITH lookup AS (FROM region_reference),
     published AS (WITH facts AS (FROM credit_events) FROM {{ latest_versions }}),
     merged AS {{ silver_event_upsert }},
     earlier AS (WITH facts AS (FROM published) FROM {{ cohorts_of_facts }}),
     later AS (WITH facts AS (FROM merged) FROM {{ cohorts_of_facts }})
SELECT coalesce(b.cohort_month, a.cohort_month) AS cohort_month,
       coalesce(b.macro_region, a.macro_region) AS macro_region,
       coalesce(b.risk_segment, a.risk_segment) AS risk_segment,
       CASE WHEN b.loans IS NULL THEN 'added' WHEN a.loans IS NULL THEN 'removed' ELSE 'restated' END AS change,
       b.loans AS loans_before, a.loans AS loans_after,
       round(b.total_balance, 2) AS balance_before, round(a.total_balance, 2) AS balance_after,
       round(b.balance_at_risk, 2) AS risk_before, round(a.balance_at_risk, 2) AS risk_after
FROM earlier b
FULL JOIN later a
  ON b.cohort_month = a.cohort_month
 AND b.macro_region IS NOT DISTINCT FROM a.macro_region
 AND b.risk_segment IS NOT DISTINCT FROM a.risk_segment
WHERE [loans_before, balance_before, risk_before] IS DISTINCT FROM [loans_after, balance_after, risk_after]
