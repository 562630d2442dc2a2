-- The `facts` joined to every row of their region in `lookup`, with the risk columns.
SELECT e.* RENAME (ingest_timestamp AS ingest_timestamp_x, ingest_date AS ingest_date_x,
                   source_system AS source_system_x, ingest_type AS ingest_type_x,
                   source_file AS source_file_x),
       r.macro_region, r.risk_segment,
       r.ingest_timestamp AS ingest_timestamp_y, r.ingest_date AS ingest_date_y,
       r.source_system AS source_system_y, r.ingest_type AS ingest_type_y, r.source_file AS source_file_y,
       coalesce(strftime(event_time, '%Y-%m'), 'NaT') AS cohort_month,
       coalesce(days_past_due > 30, false) AS is_in_default,
       CASE WHEN days_past_due > 30 THEN outstanding_balance ELSE 0 END AS balance_at_risk
FROM facts e
LEFT JOIN lookup r ON e.region IS NOT DISTINCT FROM r.region
