SELECT cluster_id, arm, count(*) AS n, fsum(score) AS total, fsum(score * score) AS total_sq
FROM arm_scores
GROUP BY cluster_id, arm
