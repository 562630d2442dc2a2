-- For each loan and `snapshot` month from its first to the latest of any loan: its last event so far.
WITH month_ends AS {{ month_end_events }},
     calendar AS (
    SELECT loan_id, unnest(generate_series(min(month), (SELECT max(month) FROM month_ends))) AS snapshot
    FROM month_ends
    GROUP BY loan_id
)
SELECT e.*, snapshot, printf('%04d-%02d', snapshot // 12, snapshot % 12 + 1) AS snapshot_month,
       coalesce(days_past_due > 30, false) AS is_in_default
FROM calendar c
ASOF JOIN month_ends e ON c.loan_id = e.loan_id AND c.snapshot >= e.month
