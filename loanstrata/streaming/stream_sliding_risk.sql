SELECT (date_trunc('week', event_time) - to_weeks(weeks_back))::TIMESTAMP AS period_start, macro_region,
       count(*) AS events, avg(is_in_default::INTEGER) AS default_rate,
       coalesce(sum(balance_at_risk), 0) AS balance_at_risk
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM {{ enriched_events }} WHERE event_time IS NOT NULL)
GROUP BY period_start, macro_region
