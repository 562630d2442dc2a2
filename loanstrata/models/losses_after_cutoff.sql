-- The loans that were known to be open on 2025-07-01, and what became of them in the next six months.
WITH booked AS {{ booked_entries }},
     later AS (FROM booked WHERE entry_time >= TIMESTAMP '2025-07-01' AND entry_time < TIMESTAMP '2026-01-01')
SELECT loan_id,
       EXISTS (
           FROM credit_events e
           WHERE e.loan_id = s.loan_id AND e.days_past_due > 30
             AND e.event_time >= TIMESTAMP '2025-07-01' AND e.event_time < TIMESTAMP '2026-01-01'
       ) AS defaulted,
       (SELECT coalesce(sum(amount), 0) FROM later WHERE later.loan_id = s.loan_id AND entry_type = 'WRITE_OFF')
           AS written_off,
       (SELECT coalesce(sum(if(entry_type = 'WRITE_OFF', amount, -amount)), 0)
        FROM later WHERE later.loan_id = s.loan_id)
           AS realized_loss
FROM {{ loan_state_as_of }} s
WHERE known_outstanding_balance > 0
  AND loan_id NOT IN (SELECT loan_id FROM booked WHERE entry_type = 'WRITE_OFF' AND entry_time < TIMESTAMP '2025-07-01')
