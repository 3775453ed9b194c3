SELECT * REPLACE (nullif(patient_id, 'NA') AS patient_id) FROM gene_panel
