-- The balance at risk of each macro region in every month from the first to the last.
WITH dated AS (
    SELECT macro_region, date_trunc('month', event_time) AS month, balance_at_risk
    FROM {{ enriched_events }}
    WHERE event_time IS NOT NULL
), calendar AS (
    SELECT macro_region,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated)) AS month,
           0 AS balance_at_risk
    FROM (SELECT DISTINCT macro_region FROM dated)
)
SELECT macro_region, month, sum(balance_at_risk) AS balance_at_risk
FROM (FROM dated UNION ALL FROM calendar)
GROUP BY ALL
