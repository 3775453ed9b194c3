WITH ranked AS (
    SELECT cluster_id, arm, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank,
           count(*) OVER (PARTITION BY cluster_id, round(score, 6)) AS n_equal
    FROM arm_scores
    WINDOW ascending AS (PARTITION BY cluster_id ORDER BY round(score, 6))
),
sums AS (
    SELECT cluster_id, count(*) FILTER (arm = 'case') AS n_case,
           count(*) FILTER (arm = 'control') AS n_control, count(*) AS n,
           n_case * n_control AS pairs,
           sum(mid_rank) FILTER (arm = 'case') - n_case * (n_case + 1) / 2 AS u_stat,
           sum(n_equal ^ 2 - 1) AS ties
    FROM ranked
    GROUP BY cluster_id
)
SELECT cluster_id, n_case, n_control, u_stat, u_stat / pairs AS auc,
       (u_stat - pairs / 2) / nullif(sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1)))), 0)
           AS z_score
FROM sums
WHERE pairs > 0
