SELECT macro_region, strftime(month, '%Y-%m') AS cohort_month, balance_at_risk,
       lag(balance_at_risk, 1) OVER in_time AS previous_month,
       lag(balance_at_risk, 12) OVER in_time AS previous_year,
       avg(balance_at_risk) OVER (in_time ROWS 2 PRECEDING) AS moving_mean
FROM {{ risk_series }}
WINDOW in_time AS (PARTITION BY macro_region ORDER BY month)
