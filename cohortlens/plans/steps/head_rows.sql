SELECT row_id, patient_id, diagnosis, pos, gene_id, raw_value
FROM stored_cells
ORDER BY gene_id, row_id, pos
LIMIT 10
