WITH lines AS (
    SELECT macro_region, last_month,
           if(count(*) = 1, 0, regr_slope(balance_at_risk, date_diff('month', last_month, month))) AS slope,
           avg(balance_at_risk) - slope * avg(date_diff('month', last_month, month)) AS at_last_month
    FROM (SELECT *, max(month) OVER () AS last_month FROM {{ risk_series }})
    GROUP BY macro_region, last_month
)
SELECT macro_region, strftime(last_month + to_months(ahead), '%Y-%m') AS forecast_month,
       at_last_month + slope * ahead AS forecast, slope
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM lines)
