WITH levels AS (
    SELECT row_id, count(value) AS n_numbers, favg(log_value) AS level
    FROM expression_rows LEFT JOIN stored_cells USING (row_id)
    GROUP BY row_id
),
scored AS (
    SELECT row_id, n_numbers, level, gap / nullif(1.4826 * median(abs(gap)) OVER (), 0) AS robust_z
    FROM (SELECT *, level - median(level) OVER () AS gap FROM levels)
)
SELECT *,
       CASE
           WHEN n_numbers < 0.9 * (SELECT count(*) FROM gene_columns) THEN 'sparse'
           WHEN abs(robust_z) > 3.5 THEN 'outlier'
           ELSE 'ok'
       END AS verdict
FROM scored
