WITH stated AS (
    SELECT *, value <> lag(value) OVER (PARTITION BY loan_id, column_name ORDER BY step) AS is_change
    FROM (SELECT loan_id, event_time, step,
                 COLUMNS('^(customer_id|region|principal_amount|interest_rate|term_months)$')::VARCHAR AS '\1'
          FROM {{ loan_timeline }})
    UNPIVOT (value FOR column_name IN (customer_id, region, principal_amount, interest_rate, term_months))
)
SELECT loan_id, column_name, count(*) FILTER (WHERE is_change) AS changes,
       count(DISTINCT value) AS distinct_values,
       min(event_time) FILTER (WHERE is_change) AS first_change,
       max(event_time) FILTER (WHERE is_change) AS last_change
FROM stated
GROUP BY loan_id, column_name
HAVING changes > 0
