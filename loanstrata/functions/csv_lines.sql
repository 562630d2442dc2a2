-- The `fields` of each `line` of the CSV files among `files`. Line 1 is the header.
WITH split AS (
    SELECT file_name,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+') AS lines
    FROM files
    WHERE ends_with(file_name, '.csv')
)
SELECT file_name, line,
       [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
FROM (SELECT file_name, generate_subscripts(lines, 1) AS line, unnest(lines) AS record FROM split)
