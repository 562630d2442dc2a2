WITH files AS (FROM landing_event_files),
     headers AS (SELECT file_name, list(column_name) AS names FROM {{ csv_headers }} GROUP BY file_name),
     counts AS (
    SELECT file_name, count(*) AS records, count(*) FILTER (WHERE len(fields) < len(names)) AS short_records,
           count(*) FILTER (WHERE len(fields) > len(names)) AS long_records
    FROM {{ csv_lines }}
    JOIN headers USING (file_name)
    WHERE line > 1
    GROUP BY file_name
), measured AS (
    SELECT file_name, coalesce(records, 0) AS records, coalesce(short_records, 0) AS short_records,
           coalesce(long_records, 0) AS long_records,
           coalesce(array_to_string(
               [name FOR name IN ['event_id', 'loan_id', 'customer_id', 'event_time', 'region',
                                  'outstanding_balance', 'interest_rate', 'days_past_due']
                IF NOT list_contains(coalesce(names, []), name)], ','), '') AS missing_columns,
           nullif(first_value(file_name) OVER (PARTITION BY csv_text ORDER BY arrived_at, file_name), file_name)
               AS copy_of
    FROM files
    LEFT JOIN headers USING (file_name)
    LEFT JOIN counts USING (file_name)
    WHERE ends_with(file_name, '.csv')
)
SELECT file_name,
       CASE WHEN records IS NULL THEN 'ignored'
            WHEN records = 0 THEN 'empty'
            WHEN copy_of IS NOT NULL THEN 'copy'
            WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN short_records + long_records > 0 THEN 'malformed'
            ELSE 'ok' END AS status,
       records, short_records, long_records, missing_columns, copy_of
FROM files
LEFT JOIN measured USING (file_name)
