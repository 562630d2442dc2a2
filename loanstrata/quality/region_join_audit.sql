WITH counts AS (
    SELECT region, count(*) FILTER (WHERE is_event) AS events, coalesce(sum(balance), 0) AS total_balance,
           count(*) FILTER (WHERE NOT is_event) AS lookup_rows,
           regexp_extract_all(
               upper(regexp_replace(region, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '(?s).') AS letters
    FROM (SELECT region, true AS is_event, outstanding_balance AS balance FROM credit_events
          UNION ALL SELECT region, false, NULL FROM region_reference)
    GROUP BY region
), distances AS (
    -- levenshtein() counts bytes, so each pair is first rewritten with one byte per code point.
    SELECT u.region, k.region AS known,
           levenshtein(
               coalesce(array_to_string(
                   [chr(coalesce(list_position(k.letters, letter), 127)) FOR letter IN u.letters], ''), ''),
               coalesce(array_to_string(
                   [chr(list_position(k.letters, letter)) FOR letter IN k.letters], ''), '')) AS distance
    FROM counts u
    JOIN counts k ON abs(len(u.letters) - len(k.letters)) <= 2
    WHERE u.lookup_rows = 0 AND k.lookup_rows > 0
)
SELECT region, events, total_balance, lookup_rows,
       CASE WHEN events = 0 THEN 'unused' WHEN lookup_rows = 0 THEN 'unmatched'
            WHEN lookup_rows > 1 THEN 'multiplied' ELSE 'matched' END AS status,
       (SELECT first(known ORDER BY distance, known) FROM distances d WHERE d.region = c.region AND distance <= 2)
           AS suggestion
FROM counts c
