WITH facts AS (FROM credit_events UNION ALL FROM incoming_events)
SELECT * FROM {{ latest_versions }}
