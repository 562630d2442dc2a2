SELECT coalesce(strftime(event_time, '%Y-%m'), 'NaT') AS cohort_month, macro_region, risk_segment,
       count(*) AS events, count(DISTINCT loan_id) AS loans,
       coalesce(sum(outstanding_balance), 0) AS total_balance,
       coalesce(sum(outstanding_balance) FILTER (WHERE days_past_due > 30), 0) AS balance_at_risk
FROM credit_events e
ASOF LEFT JOIN {{ stated_regions }} r ON e.region = r.region AND e.event_time >= r.ingest_timestamp
GROUP BY ALL
