SELECT cohort, unnest([0, 1, (SELECT min(pos) FROM gene_columns)]) AS pos, slot,
       unnest([patient_id, diagnosis, cells[(SELECT min(pos) FROM gene_columns) - 1]]) AS item
FROM (
    SELECT expression_rows.*, coalesce(cohorts.cohort, 'other') AS cohort,
           (row_number() OVER (PARTITION BY cohorts.cohort ORDER BY row_id))::INT AS slot
    FROM expression_rows LEFT JOIN cohorts USING (diagnosis)
)
WHERE slot <= 9
