WITH trials AS (
    SELECT cluster_id, left_out, $t_score AS t_trial
    FROM arm_row_scores
    JOIN (SELECT DISTINCT cluster_id, batch_id AS left_out FROM arm_row_scores) USING (cluster_id)
    WHERE batch_id <> left_out
    GROUP BY cluster_id, left_out
)
SELECT cluster_id, t_all, count(t_trial) AS n_trials, min(t_trial) AS t_min, max(t_trial) AS t_max
FROM (SELECT cluster_id, $t_score AS t_all FROM arm_row_scores GROUP BY cluster_id)
LEFT JOIN trials USING (cluster_id)
GROUP BY cluster_id, t_all
