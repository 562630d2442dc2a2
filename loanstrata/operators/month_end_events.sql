-- The last event of each loan in each month in which it has one.
SELECT *
FROM {{ loan_timeline }}
QUALIFY step = max(step) OVER (PARTITION BY loan_id, month)
