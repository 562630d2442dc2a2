WITH buckets AS (
    SELECT *,
           CASE WHEN outstanding_balance = 0 THEN 'closed'
                WHEN days_past_due = 0 THEN 'current'
                WHEN days_past_due BETWEEN 1 AND 30 THEN '1_30'
                WHEN days_past_due BETWEEN 31 AND 60 THEN '31_60'
                WHEN days_past_due BETWEEN 61 AND 90 THEN '61_90'
                WHEN days_past_due > 90 THEN 'over_90'
                ELSE 'unknown' END AS bucket
    FROM {{ month_end_events }}
)
SELECT strftime(a.event_time, '%Y-%m') AS from_month, a.bucket AS from_bucket,
       coalesce(b.bucket, 'unreported') AS to_bucket,
       count(*) AS loans, coalesce(sum(a.outstanding_balance), 0) AS balance,
       loans / sum(loans) OVER (PARTITION BY from_month, from_bucket) AS roll_rate
FROM buckets a
LEFT JOIN buckets b ON a.loan_id = b.loan_id AND b.month = a.month + 1
WHERE a.month < (SELECT max(month) FROM buckets)
GROUP BY from_month, from_bucket, to_bucket
