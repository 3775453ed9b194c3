WITH shares AS (
    SELECT row_id, arm, pos, gene_id,
           log2(1 + 1000000 * greatest(value, 0)
               / nullif(fsum(greatest(value, 0)) OVER (PARTITION BY row_id), 0)) AS y
    FROM stored_cells
    WHERE arm IS NOT NULL AND value IS NOT NULL
),
scales AS (
    SELECT pos, avg(y) AS mean, stddev_pop(y) AS deviation
    FROM shares GROUP BY pos HAVING deviation > 0
),
scores AS (
    SELECT cluster_id, row_id, arm, avg((y - mean) / deviation) AS score
    FROM shares JOIN scales USING (pos) JOIN distinct_members USING (gene_id)
    WHERE y IS NOT NULL
    GROUP BY ALL
)
SELECT cluster_id, $t_score AS t_score,
       count(*) FILTER (arm = 'case') AS n_case, count(*) FILTER (arm = 'control') AS n_control
FROM scores
GROUP BY cluster_id
