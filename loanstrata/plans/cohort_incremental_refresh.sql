WITH facts AS (FROM credit_events UNION ALL FROM incoming_events), lookup AS (FROM region_reference)
SELECT *, cohort_month IN (SELECT coalesce(strftime(event_time, '%Y-%m'), 'NaT') FROM incoming_events) AS refreshed
FROM {{ cohorts_of_facts }}
