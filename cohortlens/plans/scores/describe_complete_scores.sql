WITH needed AS (
    SELECT cluster_id, count(*) AS n_cells, unnest(['case', 'control']) AS arm
    FROM listed_members JOIN gene_columns USING (gene_id)
    GROUP BY cluster_id
),
sums AS (
    SELECT cluster_id, arm, row_id, count(value) AS n_cells, fsum(value) AS score
    FROM member_cells
    GROUP BY ALL
)
SELECT cluster_id, arm, count(score) AS n, avg(score) AS mean, avg(score * score) AS mean_sq
FROM needed LEFT JOIN sums USING (cluster_id, arm, n_cells)
GROUP BY cluster_id, arm
