SELECT pos, gene_id, $t_score AS t_score,
       avg(score) FILTER (arm = 'case') AS mean_case,
       avg(score) FILTER (arm = 'control') AS mean_control,
       count(score) FILTER (arm = 'case') AS n_case,
       count(score) FILTER (arm = 'control') AS n_control,
       stddev_pop(score) FILTER (arm = 'case') AS std_case,
       stddev_pop(score) FILTER (arm = 'control') AS std_control,
       CASE WHEN mean_case > 0 AND mean_control > 0 THEN log2(mean_case / mean_control) END
           AS log2_fold
FROM gene_columns LEFT JOIN (SELECT pos, arm, value AS score FROM stored_cells) USING (pos)
GROUP BY pos, gene_id
