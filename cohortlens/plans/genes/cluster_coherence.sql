WITH member_logs AS (
    SELECT cluster_id, arm, row_id, pos, log_value
    FROM stored_cells JOIN distinct_members USING (gene_id)
    WHERE arm IS NOT NULL AND value IS NOT NULL
),
pairs AS (
    SELECT cluster_id, arm, corr(a.log_value, b.log_value) AS correlation
    FROM member_logs a JOIN member_logs b USING (cluster_id, arm, row_id)
    WHERE a.pos < b.pos
    GROUP BY cluster_id, arm, a.pos, b.pos
    HAVING count(*) >= 3 AND isfinite(correlation)
)
SELECT cluster_id, arm, count(*) AS n_pairs, avg(correlation) AS mean_correlation,
       min(correlation) AS min_correlation
FROM pairs
GROUP BY cluster_id, arm
