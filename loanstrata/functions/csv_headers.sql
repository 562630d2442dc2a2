-- Each field of each header among `files`, as written and as a column name.
SELECT *,
       translate(lower(regexp_replace(raw_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), ' /.', '__')
           AS column_name
FROM (
    SELECT file_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS raw_name
    FROM {{ csv_lines }}
    WHERE line = 1
)
