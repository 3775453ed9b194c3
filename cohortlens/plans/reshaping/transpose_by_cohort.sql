WITH samples AS (
    SELECT row_id, coalesce(cohort, 'other') AS cohort
    FROM expression_rows LEFT JOIN cohorts USING (diagnosis)
)
SELECT cohort, pos, gene_id, count(row_id) AS n_rows,
       coalesce(list(value ORDER BY row_id) FILTER (row_id IS NOT NULL), []) AS cell_values
FROM (SELECT *, unnest(['nci', 'mci', 'ad', 'other']) AS cohort FROM gene_columns)
LEFT JOIN samples USING (cohort)
LEFT JOIN (SELECT row_id, pos, value FROM stored_cells) USING (row_id, pos)
GROUP BY cohort, pos, gene_id
