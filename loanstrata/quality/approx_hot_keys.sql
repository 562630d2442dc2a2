SELECT column_name, key_value, (SELECT count(*) FROM credit_events) AS total_rows, count(*) AS approx_rows
FROM (SELECT loan_id::VARCHAR AS loan_id, customer_id::VARCHAR AS customer_id, region FROM credit_events)
UNPIVOT (key_value FOR column_name IN (loan_id, customer_id, region))
GROUP BY column_name, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM credit_events)
