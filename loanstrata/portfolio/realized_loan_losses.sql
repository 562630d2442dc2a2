WITH lookup AS (FROM region_reference),
     loans AS (
    SELECT loan_id, min(entry_time) FILTER (WHERE entry_type = 'WRITE_OFF') AS written_off_at,
           sum(amount) FILTER (WHERE entry_type = 'WRITE_OFF') AS written_off,
           coalesce(sum(amount) FILTER (WHERE entry_type = 'RECOVERY'), 0) AS recovered
    FROM {{ booked_entries }}
    GROUP BY loan_id
    HAVING written_off_at IS NOT NULL
), states AS (
    SELECT loan_id, macro_region, risk_segment
    FROM {{ loan_timeline }} e
    JOIN loans USING (loan_id)
    LEFT JOIN {{ region_attributes }} r ON e.region IS NOT DISTINCT FROM r.region
    WHERE event_time <= written_off_at
    QUALIFY step = max(step) OVER (PARTITION BY loan_id)
)
SELECT loan_id, written_off_at, macro_region, risk_segment, written_off, recovered, written_off - recovered AS net_loss,
       CASE WHEN written_off > 0 THEN (written_off - recovered) / written_off END AS loss_rate
FROM loans
LEFT JOIN states USING (loan_id)
