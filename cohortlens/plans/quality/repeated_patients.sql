SELECT patient_id, count(*) AS n_rows, count(DISTINCT cells) AS n_profiles,
       count(DISTINCT [diagnosis]) AS n_diagnoses, count(DISTINCT batch_id) AS n_batches,
       min(row_id) AS first_row_id, count(DISTINCT arm) = 2 AS in_both_arms
FROM expression_rows LEFT JOIN arms USING (diagnosis)
GROUP BY patient_id
HAVING n_rows >= 2
