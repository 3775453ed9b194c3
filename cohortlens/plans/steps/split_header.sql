SELECT line_id, len(fields)::INT AS n_fields,
       (SELECT len(fields)::INT FROM file_header) AS n_header_fields
FROM file_lines
WHERE line <> (SELECT line FROM file_header)
