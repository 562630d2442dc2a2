WITH facts AS (FROM credit_events UNION ALL FROM incoming_events), lookup AS (FROM region_reference)
SELECT * FROM {{ state_of_facts }}
