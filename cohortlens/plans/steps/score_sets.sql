SELECT cluster_id, patient_id, diagnosis, arm, CASE WHEN n_missing = 0 THEN score END AS score
FROM arm_scores
