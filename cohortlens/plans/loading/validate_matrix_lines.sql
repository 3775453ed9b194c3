WITH earlier_lines AS (
    SELECT this.line_id, this.line = earlier.line AS same_line,
           this.diagnosis <> earlier.diagnosis AS other_code
    FROM file_rows this
    JOIN file_rows earlier
        ON this.patient_id = earlier.patient_id AND this.line_id > earlier.line_id
),
widths AS (
    SELECT line_id, len(fields) - (SELECT len(fields) FROM file_header) AS surplus FROM file_rows
)
SELECT line_id, 'header_copy' AS problem, 1::BIGINT AS amount
FROM file_lines
WHERE line = (SELECT line FROM file_header) AND line_id > (SELECT line_id FROM file_header)
UNION ALL
SELECT line_id, 'no_fields', 1
FROM file_lines
WHERE line <> (SELECT line FROM file_header) AND len(fields) < 2
UNION ALL SELECT line_id, 'short', -surplus FROM widths WHERE surplus < 0
UNION ALL SELECT line_id, 'long', surplus FROM widths WHERE surplus > 0
UNION ALL SELECT line_id, 'empty_patient', 1 FROM file_rows WHERE patient_id = ''
UNION ALL
SELECT line_id, 'unknown_diagnosis', 1
FROM file_rows
WHERE diagnosis NOT IN ('1', '2', '3', '4', '5', '6', 'NA')
UNION ALL SELECT DISTINCT line_id, 'repeated_line', 1 FROM earlier_lines WHERE same_line
UNION ALL SELECT DISTINCT line_id, 'repeated_patient', 1 FROM earlier_lines
UNION ALL SELECT DISTINCT line_id, 'conflicting_diagnosis', 1 FROM earlier_lines WHERE other_code
UNION ALL
SELECT line_id, 'bad_cells', count(*)
FROM file_cells
WHERE value IS NULL AND raw_value NOT IN ('NA', '')
GROUP BY line_id
