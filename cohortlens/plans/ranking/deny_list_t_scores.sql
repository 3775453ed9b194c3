SELECT cluster_id, $t_score AS t_score,
       count(*) FILTER (arm = 'case') AS n_case,
       count(*) FILTER (arm = 'control') AS n_control,
       count(*) FILTER (cohort = 'other') AS n_unknown
FROM (
    SELECT cluster_id, cohort, score, CASE diagnosis WHEN '1' THEN 'control' ELSE 'case' END AS arm
    FROM subject_scores
    WHERE diagnosis IS NULL OR diagnosis NOT IN ('NA', '2', '3', '6')
)
GROUP BY cluster_id
