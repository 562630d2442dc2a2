WITH lags AS (
    SELECT strftime(event_time, '%Y-%m') AS cohort_month, ingest_date - event_time::DATE AS days,
           count(*) OVER (PARTITION BY cohort_month ORDER BY days) AS reached,
           count(*) OVER (PARTITION BY cohort_month) AS size
    FROM credit_events
    WHERE event_time IS NOT NULL
)
SELECT cohort_month, count(*) AS events, count(*) FILTER (WHERE days < 0) AS early_events,
       count(*) FILTER (WHERE days > 7) AS late_events,
       min(days) FILTER (WHERE reached * 100 >= size * 50) AS median_lag,
       min(days) FILTER (WHERE reached * 100 >= size * 95) AS p95_lag,
       min(days) FILTER (WHERE reached * 100 >= size * 99) AS p99_lag,
       max(days) AS max_lag
FROM lags
GROUP BY cohort_month
