SELECT cluster_id, arm, count(complete) AS n, avg(complete) AS mean,
       avg(complete * complete) AS mean_sq
FROM (SELECT *, CASE WHEN n_missing = 0 THEN score END AS complete FROM arm_scores)
GROUP BY cluster_id, arm
