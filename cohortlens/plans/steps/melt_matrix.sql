SELECT row_id, patient_id, diagnosis, pos, gene_id, raw_value FROM stored_cells
