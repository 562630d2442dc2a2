-- The latest event of each loan that still owes money, with the attributes of its region.
WITH facts AS (FROM credit_events), lookup AS (FROM region_reference)
SELECT e.*, macro_region, risk_segment
FROM {{ latest_events }} e
LEFT JOIN {{ region_attributes }} r ON e.region IS NOT DISTINCT FROM r.region
WHERE loan_id IS NOT NULL AND outstanding_balance > 0
