WITH batch_scores AS (
    SELECT batch_id, cluster_id, patient_id, diagnosis, arm, fsum(coalesce(value, 0)) AS score
    FROM member_cells
    GROUP BY ALL
),
report AS (
    SELECT batch_id, cluster_id, $t_score AS t_score,
           count(*) FILTER (arm = 'case') AS n_case, count(*) FILTER (arm = 'control') AS n_control
    FROM batch_scores
    GROUP BY batch_id, cluster_id
)
SELECT batch_id,
       (row_number() OVER (PARTITION BY batch_id ORDER BY round(t_score, 6) DESC, cluster_id))::INT
           AS rank,
       cluster_id, t_score, n_case, n_control
FROM report
WHERE t_score IS NOT NULL AND n_case >= 3 AND n_control >= 3
QUALIFY rank <= 5
