WITH outcomes AS (
    SELECT patient_id, CASE WHEN max(diagnosis) >= '4' THEN 'case' ELSE 'control' END AS arm
    FROM diagnosis_updates
    WHERE diagnosis IN ('1', '2', '3', '4', '5')
    GROUP BY patient_id
)
SELECT cluster_id, $t_score AS t_score,
       count(*) FILTER (arm = 'case') AS n_case, count(*) FILTER (arm = 'control') AS n_control
FROM (SELECT cluster_id, patient_id, score FROM subject_scores WHERE cohort = 'mci')
JOIN outcomes USING (patient_id)
GROUP BY cluster_id
