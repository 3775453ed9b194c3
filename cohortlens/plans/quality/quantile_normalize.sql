WITH placed AS (
    SELECT row_id, pos, coalesce(value, 0) AS filled,
           row_number() OVER (PARTITION BY row_id ORDER BY filled) AS place
    FROM (
        SELECT row_id, unnest((SELECT list(pos) FROM gene_columns)) AS pos
        FROM (SELECT DISTINCT row_id FROM stored_cells WHERE value IS NOT NULL)
    )
    LEFT JOIN stored_cells USING (row_id, pos)
)
SELECT row_id, pos, avg(target) OVER (PARTITION BY row_id, filled) AS normalized
FROM (SELECT *, avg(filled) OVER (PARTITION BY place) AS target FROM placed)
