SELECT line_id, pos, patient_id, diagnosis, coalesce(cohort, 'other') AS cohort, gene_id, raw_value,
       coalesce(value, 0) AS value, file_cells.value IS NULL AS is_missing
FROM file_cells LEFT JOIN cohorts USING (diagnosis)
