WITH latest AS (WITH facts AS (FROM credit_events) FROM {{ latest_versions }}),
     facts AS (
    FROM latest
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL
      AND (days_past_due < 0 OR outstanding_balance < 0 OR interest_rate < 0 OR interest_rate > 1) IS NOT TRUE
), lookup AS (
    FROM region_reference
    QUALIFY 1 = row_number() OVER (
        PARTITION BY region ORDER BY ingest_timestamp DESC, macro_region DESC, risk_segment DESC)
)
SELECT * FROM {{ cohorts_of_facts }}
