SELECT row_id, patient_id, diagnosis, arm FROM expression_rows LEFT JOIN arms USING (diagnosis)
