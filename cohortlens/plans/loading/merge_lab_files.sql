WITH lab_fields AS (
    SELECT file_name, line_id, is_first, is_header, fields[1] AS patient_id,
           generate_subscripts(fields, 1) - 1 AS pos, unnest(fields) AS raw_value
    FROM (
        SELECT *, string_split(line, ',') AS fields,
               row_number() OVER by_arrival = 1 AS is_first,
               line = first_value(line) OVER by_arrival AS is_header
        FROM lab_lines
        WINDOW by_arrival AS (PARTITION BY file_name ORDER BY line_id)
    )
),
names AS (SELECT file_name, pos, raw_value AS gene_id FROM lab_fields WHERE is_first AND pos >= 2)
SELECT patient_id, gene_id,
       last(value ORDER BY line_id, pos) FILTER (value IS NOT NULL) AS value,
       last(file_name ORDER BY line_id, pos) FILTER (value IS NOT NULL) AS source_file,
       count(*) AS n_cells, count(DISTINCT file_name) AS n_files
FROM lab_fields JOIN names USING (file_name, pos) LEFT JOIN numbers USING (raw_value)
WHERE NOT is_header
GROUP BY patient_id, gene_id
