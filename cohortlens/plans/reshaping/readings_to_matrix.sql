WITH patients AS (
    SELECT patient_id,
           any_value(diagnosis ORDER BY measured_at DESC NULLS LAST, reading_id DESC) AS diagnosis
    FROM gene_readings
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
),
latest AS (
    SELECT patient_id, gene_id,
           first(bare_text ORDER BY measured_at DESC NULLS LAST, reading_id DESC) AS cell
    FROM gene_readings JOIN numbers USING (raw_value)
    GROUP BY patient_id, gene_id
)
SELECT patient_id, coalesce(diagnosis, 'NA') AS diagnosis,
       string_agg(coalesce(cell, 'NA'), ',' ORDER BY pos) AS cell_text, count(cell) AS n_filled
FROM (SELECT *, unnest((SELECT list(pos) FROM gene_columns)) AS pos FROM patients)
JOIN gene_columns USING (pos)
LEFT JOIN latest USING (patient_id, gene_id)
GROUP BY ALL
