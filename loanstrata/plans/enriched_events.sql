WITH facts AS (FROM credit_events), lookup AS (FROM region_reference)
SELECT * FROM {{ enriched_facts }}
