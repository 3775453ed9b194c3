SELECT line_id, generate_subscripts(fields, 1) - 1 AS pos, unnest(fields) AS token
FROM (SELECT line_id, string_split(line, ',') AS fields FROM cluster_lines)
