WITH cells AS (
    SELECT strftime(event_time, '%Y-%m') AS cohort_month, column_name, value,
           count(value) OVER (PARTITION BY column_name ORDER BY value) AS reached,
           count(value) OVER (PARTITION BY column_name) AS size
    FROM credit_events
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (principal_amount, outstanding_balance, interest_rate))
    WHERE event_time IS NOT NULL
), deciles AS (
    SELECT column_name, list(edge) AS edges
    FROM (SELECT column_name, min(value) FILTER (WHERE reached * 10 >= size * tenth) AS edge
          FROM (SELECT *, unnest(range(1, 10)) AS tenth FROM cells)
          GROUP BY column_name, tenth)
    GROUP BY column_name
), bins AS (
    SELECT cohort_month, column_name, bin, count(*) AS events,
           count(*) FILTER (WHERE bin = if(value IS NULL, 10, len([e FOR e IN edges IF e < value]))) AS hits
    FROM (SELECT *, unnest(range(11)) AS bin FROM cells JOIN deciles USING (column_name))
    GROUP BY ALL
), shares AS (
    SELECT *, (hits + 0.5) / (events + 5.5) AS actual,
           (sum(hits) OVER all_months + 0.5) / (sum(events) OVER all_months + 5.5) AS expected
    FROM bins
    WINDOW all_months AS (PARTITION BY column_name, bin)
)
SELECT cohort_month, column_name, events, sum((actual - expected) * ln(actual / expected)) AS psi
FROM shares
GROUP BY ALL
