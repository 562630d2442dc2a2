WITH files AS (FROM landing_event_files)
SELECT raw_name, column_name, count(DISTINCT file_name) AS files,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       count(*) OVER (PARTITION BY column_name) AS spellings
FROM {{ csv_headers }}
JOIN files USING (file_name)
WHERE raw_name <> ''
GROUP BY raw_name, column_name
