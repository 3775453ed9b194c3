WITH scores AS (
    SELECT cluster_id, patient_id, diagnosis, arm, fsum(coalesce(value, 0)) AS score
    FROM stored_cells JOIN file_members USING (gene_id)
    WHERE arm IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY round(t_score, 6) DESC NULLS LAST, cluster_id) AS rank, *
FROM (SELECT cluster_id, $t_score AS t_score FROM scores GROUP BY cluster_id)
QUALIFY rank <= 10
