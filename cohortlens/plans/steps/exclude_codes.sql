SELECT row_id, patient_id, diagnosis
FROM expression_rows
WHERE coalesce(diagnosis, '') NOT IN ('2', '3', '6', 'NA')
