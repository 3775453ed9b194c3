SELECT patient_id, gene_id, reading_id, diagnosis, value, measured_at
FROM gene_readings JOIN numbers USING (raw_value)
WHERE patient_id IS NOT NULL AND gene_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id, gene_id ORDER BY measured_at DESC NULLS LAST, reading_id DESC
) = 1
