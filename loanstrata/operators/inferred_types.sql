-- The type of each column among the cells of `parsed`, and the rule that decides it.
WITH counts AS (
    SELECT column_name, count(value) AS non_null, count(*) FILTER (WHERE NOT is_blank) AS non_blank,
           count(as_number) AS numbers, count(as_integer) AS integers, count(as_time) AS times,
           count(as_boolean) AS booleans
    FROM parsed
    GROUP BY column_name
), decided AS (
    SELECT *,
           CASE WHEN non_null = 0 THEN 'all_null'
                WHEN non_blank = 0 THEN 'all_blank'
                WHEN numbers * 10 >= non_blank * 9 THEN 'numeric_ratio'
                WHEN times * 10 >= non_blank * 8 THEN 'timestamp_ratio'
                WHEN times > 0 AND regexp_matches(column_name, '(^|_)(date|time|ts|timestamp|fecha|hora)(_|$)')
                THEN 'name_keyword'
                WHEN booleans = non_blank THEN 'true_false'
                ELSE 'text' END AS reason
    FROM counts
)
SELECT column_name,
       CASE WHEN reason = 'all_null' THEN 'dropped'
            WHEN reason = 'numeric_ratio' THEN if(integers = numbers, 'bigint', 'double')
            WHEN reason IN ('timestamp_ratio', 'name_keyword') THEN 'timestamp'
            WHEN reason = 'true_false' THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       reason
FROM decided
