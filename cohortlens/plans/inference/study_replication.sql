WITH first_study AS (
    SELECT cluster_id, $t_score AS t_first
    FROM (
        SELECT cluster_id, patient_id, diagnosis, arm, fsum(coalesce(value, 0)) AS score
        FROM file_cells JOIN arms USING (diagnosis) JOIN listed_members USING (gene_id)
        GROUP BY ALL
    )
    GROUP BY cluster_id
)
SELECT cluster_id, t_first, t_score AS t_second, (t_first + t_second) / sqrt(2) AS t_combined,
       ((t_first >= 2 AND t_second >= 2) OR (t_first <= -2 AND t_second <= -2)) IS TRUE
           AS replicated
FROM first_study FULL JOIN stored_report USING (cluster_id)
