WITH parsed AS {{ bronze_cells }}
SELECT column_name, stripped AS lost_value, count(*) AS row_count, count(DISTINCT source_file) AS source_files,
       min(ingest_date) AS first_date, max(ingest_date) AS last_date
FROM parsed
JOIN {{ inferred_types }} USING (column_name)
WHERE NOT is_blank
  AND (inferred_type IN ('bigint', 'double') AND as_number IS NULL
       OR inferred_type = 'timestamp' AND as_time IS NULL)
GROUP BY ALL
