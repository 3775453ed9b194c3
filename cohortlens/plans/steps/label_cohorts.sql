SELECT row_id, patient_id, diagnosis, coalesce(cohort, 'other') AS cohort
FROM expression_rows LEFT JOIN cohorts USING (diagnosis)
