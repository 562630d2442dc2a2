SELECT customer_id, count(*) AS loans, count(*) FILTER (WHERE days_past_due > 30) AS loans_in_default,
       sum(outstanding_balance) AS total_balance,
       sum(if(days_past_due > 30, outstanding_balance, 0)) AS balance_at_risk,
       if(customer_id IS NOT NULL AND loans_in_default > 0, sum(if(days_past_due > 30, 0, outstanding_balance)), 0)
           AS linked_balance,
       max(days_past_due) AS worst_dpd
FROM {{ open_loans }}
GROUP BY customer_id
