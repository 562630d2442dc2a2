WITH batched AS (
    SELECT *,
           (row_number() OVER (
               ORDER BY event_id, loan_id, customer_id, event_time, region, principal_amount,
                        installment_amount, outstanding_balance, interest_rate, days_past_due, term_months
           ) - 1) // 500 AS batch_id
    FROM credit_events
)
SELECT batch_id, 'credit_events_batch_' || batch_id || '_20260202T060000.csv' AS batch_label,
       count(*) AS row_count, min(event_id) AS min_event_id, max(event_id) AS max_event_id,
       coalesce(sum(outstanding_balance), 0) AS total_balance
FROM batched
GROUP BY batch_id
