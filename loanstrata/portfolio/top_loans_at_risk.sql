SELECT macro_region,
       row_number() OVER (PARTITION BY macro_region ORDER BY outstanding_balance DESC, loan_id) AS position,
       loan_id, customer_id, days_past_due, outstanding_balance AS balance_at_risk
FROM {{ open_loans }}
WHERE days_past_due > 30
QUALIFY position <= 20
