WITH files AS (FROM landing_event_files),
     cells AS {{ landed_cells }},
     parsed AS {{ parsed_cells }},
     lookup AS {{ landed_regions }},
     facts AS (
    SELECT *, NULL AS ingest_timestamp, NULL AS ingest_date, NULL AS source_system, NULL AS ingest_type,
           NULL AS source_file
    FROM {{ declared_events }}
)
SELECT * FROM {{ state_of_facts }}
