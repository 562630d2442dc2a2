WITH timeline AS {{ loan_timeline }},
     loans AS (
    SELECT strftime(min(event_time), '%Y-%m') AS vintage,
           min(month) FILTER (WHERE days_past_due > 30) - min(month) AS age_at_default,
           unnest(generate_series(0, (SELECT max(month) FROM timeline) - min(month))) AS months_on_book
    FROM timeline
    GROUP BY loan_id
)
SELECT vintage, months_on_book, count(*) AS loans,
       count(*) FILTER (WHERE age_at_default <= months_on_book) AS defaulted, defaulted / count(*) AS default_rate
FROM loans
GROUP BY vintage, months_on_book
