SELECT cluster_id, patient_id, diagnosis, score, n_cells, n_missing FROM subject_scores
