SELECT cluster_id, t_zero, t_complete, dropped_case, dropped_control
FROM (
    SELECT cluster_id, $t_score AS t_zero,
           count(*) FILTER (arm = 'case' AND n_missing > 0) AS dropped_case,
           count(*) FILTER (arm = 'control' AND n_missing > 0) AS dropped_control
    FROM arm_scores
    GROUP BY cluster_id
)
LEFT JOIN (
    SELECT cluster_id, $t_score AS t_complete
    FROM arm_scores WHERE n_missing = 0 GROUP BY cluster_id
) USING (cluster_id)
