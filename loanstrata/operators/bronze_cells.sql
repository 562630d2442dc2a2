-- Every payload cell of the Bronze events, parsed. `line` identifies its row.
WITH cells AS (
    SELECT *
    FROM (SELECT row_number() OVER () AS line, * FROM bronze_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        COLUMNS(* EXCLUDE (line, ingest_timestamp, ingest_date, source_system, ingest_type, source_file))))
)
SELECT * FROM {{ parsed_cells }}
