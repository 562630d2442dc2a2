WITH exposures AS (
    SELECT macro_region, sum(outstanding_balance) AS exposure,
           row_number() OVER (PARTITION BY macro_region ORDER BY exposure) AS rank,
           count(*) OVER (PARTITION BY macro_region) AS size,
           exposure / sum(exposure) OVER (PARTITION BY macro_region) AS part
    FROM {{ open_loans }}
    WHERE customer_id IS NOT NULL
    GROUP BY macro_region, customer_id
)
SELECT macro_region, count(*) AS customers, sum(exposure) AS total_balance, sum(part * part) AS hhi,
       sum(part) FILTER (WHERE rank > size - ceil(size / 100)) AS top_share,
       sum((2 * rank - size - 1) * part / size) AS gini
FROM exposures
GROUP BY macro_region
