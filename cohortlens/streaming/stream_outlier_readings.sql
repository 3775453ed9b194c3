WITH baselines AS (
    SELECT gene_id, avg(log_value) AS mean, nullif(stddev_pop(log_value), 0) AS deviation
    FROM stored_cells
    WHERE diagnosis = '1'
    GROUP BY gene_id
)
SELECT DISTINCT reading_id, patient_id, gene_id, value, (log_value - mean) / deviation AS z_score
FROM gene_readings JOIN numbers USING (raw_value) JOIN baselines USING (gene_id)
WHERE abs(z_score) > 4
