WITH baselines AS (
    SELECT cluster_id, avg(score) AS mean, stddev_pop(score) AS deviation
    FROM subject_scores
    WHERE diagnosis = '1'
    GROUP BY cluster_id
    HAVING deviation > 0
)
SELECT patient_id, diagnosis,
       (row_number() OVER (
           PARTITION BY patient_id, diagnosis ORDER BY round(abs(z_score), 6) DESC, cluster_id
       ))::INT AS rank,
       cluster_id, z_score
FROM (
    SELECT *, (score - mean) / deviation AS z_score
    FROM subject_scores JOIN baselines USING (cluster_id)
)
QUALIFY rank <= 3
