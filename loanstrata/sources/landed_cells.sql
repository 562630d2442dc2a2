-- The `value` of each column of each record among `files`.
SELECT file_name AS source_file, line, column_name,
       arg_min(fields[place], place) FILTER (WHERE fields[place] NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
           '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS value
FROM {{ csv_lines }}
JOIN {{ csv_headers }} USING (file_name)
WHERE line > 1
GROUP BY ALL
