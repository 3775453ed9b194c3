WITH RECURSIVE polish(sweeps, row_id, pos, residual, gene_effect, row_effect) AS (
    SELECT 0, row_id, pos, log_value, 0::DOUBLE, 0::DOUBLE FROM stored_cells WHERE value IS NOT NULL
    UNION ALL
    SELECT sweeps + 1, row_id, pos, residual - of_gene - of_row, gene_effect + of_gene,
           row_effect + of_row
    FROM (
        SELECT *, median(residual - of_gene) OVER (PARTITION BY row_id) AS of_row
        FROM (SELECT *, median(residual) OVER (PARTITION BY pos) AS of_gene FROM polish
            WHERE sweeps < 3)
    )
)
SELECT DISTINCT 'gene' AS side, pos AS id, gene_effect AS effect FROM polish WHERE sweeps = 3
UNION ALL
SELECT DISTINCT 'row', row_id, row_effect FROM polish WHERE sweeps = 3
