-- The overview of the current-state mart of the `facts` and the regions in `lookup`.
SELECT loan_id, event_id, customer_id, event_time, e.region, macro_region, risk_segment,
       outstanding_balance, days_past_due,
       coalesce(days_past_due > 30, false) AS is_in_default,
       CASE WHEN days_past_due > 30 THEN outstanding_balance ELSE 0 END AS balance_at_risk
FROM {{ latest_events }} e
LEFT JOIN {{ region_attributes }} r ON e.region IS NOT DISTINCT FROM r.region
