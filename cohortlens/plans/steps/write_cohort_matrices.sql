SELECT matrix, pos, block, items[block + 1 : block + 256] AS items
FROM (
    SELECT matrix, pos, items, unnest(range(0, len(items), 256)) AS block
    FROM (SELECT matrix, pos, string_split(line, ',')[:-2] AS items FROM export_lines)
)
WHERE matrix <> 'tagged'
