-- The traits by which loans are segmented.
SELECT loan_id,
       ln(avg(principal_amount) FILTER (WHERE principal_amount > 0)) AS log_principal,
       avg(interest_rate) FILTER (WHERE interest_rate BETWEEN 0 AND 1) AS mean_rate,
       count(*) FILTER (WHERE days_past_due > 30) / count(*) AS default_share
FROM credit_events
WHERE loan_id IS NOT NULL
GROUP BY loan_id
HAVING log_principal IS NOT NULL AND mean_rate IS NOT NULL
