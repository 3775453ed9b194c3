WITH first_members AS (
    SELECT cluster_id, pos, count(pos) OVER (PARTITION BY cluster_id) AS n_matched
    FROM file_members
    LEFT JOIN (SELECT name AS gene_id,
        min(pos) AS pos FROM file_columns WHERE pos >= 2 GROUP BY name)
        USING (gene_id)
    WHERE line_id IN (SELECT min(line_id) FROM file_entries GROUP BY cluster_id)
),
line_scores AS (
    SELECT cluster_id, arm, fsum(value) AS score
    FROM first_members JOIN file_cells USING (pos) JOIN arms USING (diagnosis)
    GROUP BY cluster_id, line_id, arm, n_matched
    HAVING count(value) = n_matched
),
answers AS (
    SELECT cluster_id, n_unmatched, $t_score AS t_score,
           avg(score) FILTER (arm = 'case') AS mean_case,
           avg(score) FILTER (arm = 'control') AS mean_control,
           count(score) FILTER (arm = 'case') AS n_case,
           count(score) FILTER (arm = 'control') AS n_control,
           stddev_pop(score) FILTER (arm = 'case') AS std_case,
           stddev_pop(score) FILTER (arm = 'control') AS std_control
    FROM (SELECT cluster_id,
        count(*) - count(pos) AS n_unmatched FROM first_members GROUP BY cluster_id)
    LEFT JOIN line_scores USING (cluster_id)
    GROUP BY cluster_id, n_unmatched
)
SELECT request_id,
       CASE WHEN plain IS NULL THEN 'invalid' WHEN cluster_id IS NULL THEN 'no_such_id'
           ELSE 'ok' END AS status,
       answers.* EXCLUDE (cluster_id)
FROM plain_requests LEFT JOIN answers ON cluster_id = plain
WHERE kind = 'cluster'
