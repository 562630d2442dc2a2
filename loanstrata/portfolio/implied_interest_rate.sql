-- Bisection on the monthly growth factor, which lies between 1 and the ratio of all installments to the principal.
WITH RECURSIVE terms AS (
    SELECT loan_id, interest_rate, principal_amount / installment_amount AS price, term_months
    FROM {{ loan_timeline }}
    WHERE principal_amount > 0 AND installment_amount > 0 AND term_months > 0
    QUALIFY step = min(step) OVER (PARTITION BY loan_id)
), brackets AS (
    SELECT *, 0 AS halvings, (1 + term_months / price) / 2 AS growth, abs(1 - term_months / price) / 2 AS reach
    FROM terms
    UNION ALL
    SELECT loan_id, interest_rate, price, term_months, halvings + 1,
           growth + if(list_sum([pow(growth, -k) FOR k IN range(1, term_months + 1)]) > price, reach, -reach) / 2,
           reach / 2
    FROM brackets
    WHERE halvings < 60
)
SELECT loan_id, interest_rate AS stated_rate, pow(growth, 12) AS annual_factor
FROM brackets
WHERE halvings = 60
