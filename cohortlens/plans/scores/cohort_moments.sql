SELECT cluster_id, cohort, count(*) AS n, fsum(score) AS total, fsum(score * score) AS total_sq
FROM subject_scores
GROUP BY cluster_id, cohort
