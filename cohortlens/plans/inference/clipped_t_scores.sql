WITH RECURSIVE remaining(passes, cluster_id, arm, score) AS (
    SELECT 0, cluster_id, arm, score FROM arm_scores
    UNION ALL
    SELECT passes + 1, cluster_id, arm, score
    FROM remaining
    JOIN (
        SELECT cluster_id, arm, avg(score) AS mean, stddev_pop(score) AS deviation
        FROM remaining
        GROUP BY cluster_id, arm
    ) USING (cluster_id, arm)
    WHERE passes < 5 AND (deviation = 0 OR round(abs(score - mean) / deviation, 6) <= 3)
)
SELECT cluster_id, $t_score AS t_score,
       count(*) FILTER (arm = 'case') AS n_case, count(*) FILTER (arm = 'control') AS n_control,
       n_before - count(*) AS n_removed
FROM remaining
JOIN (SELECT cluster_id, count(*) AS n_before FROM arm_scores GROUP BY cluster_id)
    USING (cluster_id)
WHERE passes = 5
GROUP BY cluster_id, n_before
