SELECT stage, nth::INT AS position, cluster_id, patient_id, diagnosis, gene_id, value
FROM (
    SELECT 'members' AS stage, row_number() OVER (ORDER BY line_id, position) AS nth,
           cluster_id, gene_id
    FROM file_members
    UNION ALL BY NAME
    SELECT 'cells' AS stage, row_number() OVER (ORDER BY line_id, pos) AS nth,
           patient_id, diagnosis, gene_id, coalesce(value, 0) AS value
    FROM file_cells JOIN arms USING (diagnosis)
    UNION ALL BY NAME
    SELECT 'scores' AS stage, row_number() OVER (ORDER BY cluster_id, patient_id, diagnosis) AS nth,
           cluster_id, patient_id, diagnosis, score AS value
    FROM file_scores
    UNION ALL BY NAME
    SELECT 't' AS stage, row_number() OVER (ORDER BY cluster_id) AS nth, cluster_id,
           t_score AS value
    FROM file_report
)
WHERE nth <= CASE stage WHEN 'members' THEN 10 ELSE 5 END
