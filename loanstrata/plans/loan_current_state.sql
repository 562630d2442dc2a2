WITH latest AS (WITH facts AS (FROM credit_events) FROM {{ latest_events }}),
     chosen AS (WITH lookup AS (FROM region_reference) FROM {{ region_attributes }}),
     facts AS (FROM latest),
     lookup AS (FROM chosen)
SELECT * FROM {{ enriched_facts }}
