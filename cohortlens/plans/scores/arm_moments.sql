SELECT cluster_id,
       count(*) FILTER (arm = 'control') AS n_control,
       coalesce(fsum(score) FILTER (arm = 'control'), 0) AS sum_control,
       coalesce(fsum(score * score) FILTER (arm = 'control'), 0) AS sumsq_control,
       count(*) FILTER (arm = 'case') AS n_case,
       coalesce(fsum(score) FILTER (arm = 'case'), 0) AS sum_case,
       coalesce(fsum(score * score) FILTER (arm = 'case'), 0) AS sumsq_case
FROM arm_scores
GROUP BY cluster_id
