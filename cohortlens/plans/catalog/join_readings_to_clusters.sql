SELECT cluster_id, reading_id, patient_id, diagnosis, gene_id, coalesce(value, 0) AS value
FROM (SELECT DISTINCT * FROM gene_readings)
JOIN arms USING (diagnosis)
JOIN listed_members USING (gene_id)
LEFT JOIN numbers USING (raw_value)
