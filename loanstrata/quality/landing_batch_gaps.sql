WITH batches AS (
    SELECT try_cast(regexp_extract(file_name, '^credit_events_batch_(\d{1,18})_', 1) AS BIGINT) AS number,
           min(arrived_at) AS arrived_at
    FROM landing_event_files
    WHERE ends_with(file_name, '.csv') AND number IS NOT NULL
    GROUP BY number
)
SELECT lag(number + 1, 1, 0) OVER (ORDER BY number) AS first_missing, number - 1 AS last_missing,
       number - first_missing AS missing_batches, min(arrived_at) OVER (ORDER BY number DESC) AS noticed_at
FROM batches
QUALIFY missing_batches > 0
