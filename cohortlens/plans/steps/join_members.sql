SELECT cluster_id, patient_id, diagnosis, gene_id, coalesce(value, 0) AS value
FROM member_cells
WHERE arm IS NOT NULL
