WITH files AS (FROM landing_event_files),
     last_runs(run_time) AS (VALUES (TIMESTAMP '2025-06-30 12:00:00'), (TIMESTAMP '2026-01-29 23:00:00'))
SELECT run_time::DATE AS ingest_date, file_name AS source_file, run_time AS ingest_timestamp,
       count(*) AS row_count
FROM {{ csv_lines }}
JOIN files USING (file_name)
JOIN last_runs ON arrived_at <= run_time
WHERE line > 1
GROUP BY ALL
