SELECT row_id, patient_id, diagnosis, coalesce(cohort, 'other') AS cohort, arm,
       len(cells)::INT AS n_values
FROM expression_rows LEFT JOIN cohorts USING (diagnosis)
