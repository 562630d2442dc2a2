WITH checked AS MATERIALIZED (
    SELECT *, row_number() OVER () AS serial,
           CASE WHEN event_id IN (SELECT event_id FROM credit_events) THEN 'already_loaded'
                WHEN event_id IS NULL OR loan_id IS NULL OR customer_id IS NULL OR event_time IS NULL
                     OR days_past_due < 0 OR outstanding_balance < 0 OR interest_rate < 0 OR interest_rate > 1
                THEN 'still_invalid' END AS verdict
    FROM quarantined_events
), facts AS (FROM checked WHERE verdict IS NULL)
SELECT event_id, loan_id, event_time, outstanding_balance, days_past_due, ingest_timestamp, source_file,
       coalesce(verdict, if(serial IN (SELECT serial FROM {{ latest_versions }}), 'released', 'superseded'))
           AS outcome
FROM checked
