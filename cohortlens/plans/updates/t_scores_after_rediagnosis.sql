WITH latest AS (
    SELECT patient_id, first(diagnosis ORDER BY visit_at DESC NULLS LAST, update_id DESC) AS code
    FROM diagnosis_updates
    WHERE diagnosis IS NOT NULL
    GROUP BY patient_id
),
revised_scores AS (
    SELECT cluster_id, patient_id, arms.diagnosis, arms.arm, fsum(coalesce(value, 0)) AS score
    FROM member_cells
    LEFT JOIN latest USING (patient_id)
    JOIN arms ON arms.diagnosis = coalesce(code, member_cells.diagnosis)
    GROUP BY ALL
),
revised AS (
    SELECT cluster_id, $t_score AS t_after,
           count(*) FILTER (arm = 'case') AS n_case, count(*) FILTER (arm = 'control') AS n_control
    FROM revised_scores
    GROUP BY cluster_id
)
SELECT cluster_id, t_score AS t_before, t_after,
       coalesce(revised.n_case, 0) AS n_case, coalesce(revised.n_control, 0) AS n_control
FROM stored_report FULL JOIN revised USING (cluster_id)
