SELECT patient_id, update_id, diagnosis, coalesce(cohort, 'other') AS cohort, visit_at,
       min(visit_at) FILTER (arm = 'case') OVER (PARTITION BY patient_id) AS first_case_at
FROM diagnosis_updates LEFT JOIN cohorts USING (diagnosis)
WHERE patient_id IS NOT NULL AND diagnosis IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY patient_id ORDER BY visit_at DESC NULLS LAST, update_id DESC) = 1
