-- The latest version of each ledger entry, if it can be booked. `month` counts calendar months.
SELECT *, year(entry_time) * 12 + month(entry_time) - 1 AS month
FROM (
    FROM loss_ledger
    WHERE entry_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entry_id
        ORDER BY ingest_timestamp DESC, loan_id DESC, entry_time DESC, entry_type DESC, amount DESC)
)
WHERE loan_id IS NOT NULL AND entry_time IS NOT NULL AND amount IS NOT NULL AND entry_type IN ('WRITE_OFF', 'RECOVERY')
