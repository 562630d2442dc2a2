SELECT 'valid' AS category, count(DISTINCT [event_id]) AS row_count FROM credit_events
UNION ALL SELECT 'duplicate', count(*) - count(DISTINCT [event_id]) FROM credit_events
UNION ALL SELECT 'quarantined', count(*) FROM quarantined_events
