WITH facts AS {{ silver_clean_events }},
     lookup AS (FROM region_reference),
     layers(layer, event_time, balance) AS (
    SELECT 'bronze', max(as_time) FILTER (WHERE column_name = 'event_time'),
           max(as_number) FILTER (WHERE column_name = 'outstanding_balance')
    FROM {{ bronze_cells }}
    GROUP BY line
    UNION ALL SELECT 'silver', event_time, outstanding_balance FROM facts
    UNION ALL SELECT 'gold', event_time, outstanding_balance FROM {{ enriched_facts }}
)
SELECT coalesce(strftime(event_time, '%Y-%m'), 'NaT') AS cohort_month,
       count(*) FILTER (WHERE layer = 'bronze') AS bronze_rows,
       count(*) FILTER (WHERE layer = 'silver') AS silver_rows,
       count(*) FILTER (WHERE layer = 'gold') AS gold_rows,
       coalesce(sum(balance) FILTER (WHERE layer = 'bronze'), 0) AS bronze_balance,
       coalesce(sum(balance) FILTER (WHERE layer = 'silver'), 0) AS silver_balance,
       coalesce(sum(balance) FILTER (WHERE layer = 'gold'), 0) AS gold_balance
FROM layers
GROUP BY ALL
