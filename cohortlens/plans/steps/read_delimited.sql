SELECT row_number() OVER (ORDER BY line_id) AS line_id, trimmed_fields AS fields FROM file_lines
