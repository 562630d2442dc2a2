WITH lookup AS (FROM region_reference),
     loans AS (
    SELECT first(region ORDER BY step) AS region, coalesce(bool_or(days_past_due > 30), false) AS defaulted,
           coalesce(min(month) FILTER (WHERE days_past_due > 30), max(month)) - min(month) AS duration
    FROM {{ loan_timeline }}
    GROUP BY loan_id
), outcomes AS (
    SELECT risk_segment, duration,
           (sum(count(*)) OVER (PARTITION BY risk_segment ORDER BY duration DESC))::BIGINT AS at_risk,
           count(*) FILTER (WHERE defaulted) AS defaults, count(*) FILTER (WHERE NOT defaulted) AS censored
    FROM loans l
    LEFT JOIN {{ region_attributes }} r ON l.region IS NOT DISTINCT FROM r.region
    GROUP BY risk_segment, duration
)
SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY risk_segment ORDER BY duration) AS survival
FROM outcomes
