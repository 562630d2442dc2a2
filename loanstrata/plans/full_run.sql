WITH files AS (FROM landing_event_files),
     cells AS {{ landed_cells }},
     parsed AS {{ parsed_cells }},
     lookup AS {{ landed_regions }},
     facts AS (
    SELECT DISTINCT
           max(as_integer) FILTER (WHERE column_name = 'loan_id') AS loan_id,
           max(as_time) FILTER (WHERE column_name = 'event_time') AS event_time,
           max(as_text) FILTER (WHERE column_name = 'region') AS region,
           max(as_number) FILTER (WHERE column_name = 'outstanding_balance') AS outstanding_balance,
           max(as_number) FILTER (WHERE column_name = 'days_past_due') AS days_past_due,
           list((column_name, cleaned) ORDER BY column_name) FILTER (WHERE cleaned IS NOT NULL) AS whole_row,
           NULL AS ingest_timestamp, NULL AS ingest_date, NULL AS source_system, NULL AS ingest_type,
           source_file
    FROM (
        SELECT *,
               CASE inferred_type WHEN 'bigint' THEN as_integer::VARCHAR
                                  WHEN 'double' THEN as_number::VARCHAR
                                  WHEN 'timestamp' THEN as_time::VARCHAR
                                  WHEN 'boolean' THEN as_boolean::VARCHAR
                                  ELSE as_text END AS cleaned
        FROM parsed
        JOIN {{ inferred_types }} USING (column_name)
    )
    GROUP BY source_file, line
    HAVING NOT bool_and(is_blank)
)
SELECT * FROM {{ cohorts_of_facts }}
