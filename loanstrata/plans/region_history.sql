WITH changes AS (
    SELECT *
    FROM {{ stated_regions }}
    QUALIFY [macro_region, risk_segment] IS DISTINCT FROM
            lag([macro_region, risk_segment]) OVER (PARTITION BY region ORDER BY ingest_timestamp)
)
SELECT region, macro_region, risk_segment, row_number() OVER in_time AS version,
       ingest_timestamp AS valid_from, lead(ingest_timestamp) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY region ORDER BY ingest_timestamp)
