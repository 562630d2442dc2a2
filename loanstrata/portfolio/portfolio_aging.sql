SELECT macro_region, risk_segment,
       CASE WHEN days_past_due = 0 THEN 'current'
            WHEN days_past_due BETWEEN 1 AND 30 THEN '1_30'
            WHEN days_past_due BETWEEN 31 AND 60 THEN '31_60'
            WHEN days_past_due BETWEEN 61 AND 90 THEN '61_90'
            WHEN days_past_due > 90 THEN 'over_90'
            ELSE 'unknown' END AS bucket,
       count(*) AS loans, sum(outstanding_balance) AS balance,
       balance / sum(balance) OVER (PARTITION BY macro_region, risk_segment) AS balance_share
FROM {{ open_loans }}
GROUP BY macro_region, risk_segment, bucket
