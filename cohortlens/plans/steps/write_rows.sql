SELECT row_number() OVER (ORDER BY line_id) AS line_id,
       regexp_extract(line, '^.*,')
           || regexp_replace(split_part(line, ',', -1), '^[[:space:]]+|[[:space:]]+$', '', 'g')
               AS line
FROM cluster_lines
