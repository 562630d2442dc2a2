-- The events with a loan and a time. `step` orders those of one loan; `month` counts calendar months.
SELECT *,
       year(event_time) * 12 + month(event_time) - 1 AS month,
       row_number() OVER (
           PARTITION BY loan_id
           ORDER BY event_time, event_id NULLS FIRST, ingest_timestamp, customer_id NULLS FIRST,
                    region NULLS FIRST, principal_amount NULLS FIRST, installment_amount NULLS FIRST,
                    outstanding_balance NULLS FIRST, interest_rate NULLS FIRST, days_past_due NULLS FIRST,
                    term_months NULLS FIRST) AS step
FROM credit_events
WHERE loan_id IS NOT NULL AND event_time IS NOT NULL
