WITH matched AS (
    SELECT cluster_id, pos, count(pos) OVER (PARTITION BY cluster_id) AS n_matched
    FROM listed_members
    LEFT JOIN (SELECT gene_id, min(pos) AS pos FROM gene_columns GROUP BY gene_id) USING (gene_id)
),
complete_scores AS (
    SELECT cluster_id, arm, fsum(value) AS score
    FROM matched JOIN stored_cells USING (pos)
    GROUP BY cluster_id, row_id, arm, n_matched
    HAVING count(value) = n_matched
),
answers AS (
    SELECT cluster_id AS plain, n_unmatched, $t_score AS t_score,
           avg(score) FILTER (arm = 'case') AS mean_case,
           avg(score) FILTER (arm = 'control') AS mean_control,
           count(score) FILTER (arm = 'case') AS n_case,
           count(score) FILTER (arm = 'control') AS n_control,
           stddev_pop(score) FILTER (arm = 'case') AS std_case,
           stddev_pop(score) FILTER (arm = 'control') AS std_control
    FROM (SELECT cluster_id, count(*) - count(pos) AS n_unmatched FROM matched GROUP BY cluster_id)
    LEFT JOIN complete_scores USING (cluster_id)
    GROUP BY cluster_id, n_unmatched
)
SELECT request_id, plain AS cluster_id, n_unmatched IS NOT NULL AS found, answers.* EXCLUDE (plain)
FROM plain_requests LEFT JOIN answers USING (plain)
WHERE kind = 'cluster'
