SELECT row_id, patient_id, diagnosis FROM expression_rows WHERE diagnosis IN ('4', '5')
