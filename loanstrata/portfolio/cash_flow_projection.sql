WITH RECURSIVE schedule AS (
    SELECT 0::BIGINT AS month_ahead, interest_rate / 12 AS rate, installment_amount,
           0::DOUBLE AS interest, 0::DOUBLE AS payment, outstanding_balance AS balance
    FROM {{ open_loans }}
    WHERE installment_amount > 0 AND interest_rate BETWEEN 0 AND 1 AND coalesce(days_past_due, 0) <= 30
    UNION ALL
    SELECT month_ahead + 1, rate, installment_amount, balance * rate,
           least(installment_amount, balance + balance * rate),
           greatest(balance + balance * rate - installment_amount, 0)
    FROM schedule
    WHERE month_ahead < 12
)
SELECT month_ahead, coalesce(sum(interest), 0) AS interest, coalesce(sum(payment), 0) AS payments,
       coalesce(sum(balance), 0) AS closing_balance
FROM range(1, 13) months(month_ahead)
LEFT JOIN schedule USING (month_ahead)
GROUP BY month_ahead
