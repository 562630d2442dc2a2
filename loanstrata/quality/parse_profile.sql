SELECT column_name, count(value) AS non_null,
       round_even(10000 * (count(*) - count(value)) / count(*), 0) / 100 AS null_pct,
       count(*) FILTER (WHERE NOT is_blank) AS non_blank,
       count(as_number) / nullif(non_blank, 0) AS numeric_ratio,
       count(as_time) / nullif(non_blank, 0) AS timestamp_ratio
FROM {{ bronze_cells }}
GROUP BY column_name
