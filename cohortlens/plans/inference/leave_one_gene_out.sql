WITH measured AS (
    SELECT cluster_id, gene_id AS left_out
    FROM distinct_members
    WHERE gene_id IN (SELECT gene_id FROM gene_columns)
    QUALIFY count(*) OVER (PARTITION BY cluster_id) >= 2
),
scores AS (
    SELECT cluster_id, left_out, patient_id, diagnosis, arm,
           fsum(CASE WHEN gene_id <> left_out THEN coalesce(value, 0) ELSE 0 END) AS score
    FROM member_cells JOIN measured USING (cluster_id)
    WHERE arm IS NOT NULL
    GROUP BY ALL
)
SELECT cluster_id, left_out AS gene_id, t_score AS t_all, t_without
FROM measured
LEFT JOIN stored_report USING (cluster_id)
LEFT JOIN (
    SELECT cluster_id, left_out, $t_score AS t_without FROM scores GROUP BY cluster_id, left_out
) USING (cluster_id, left_out)
