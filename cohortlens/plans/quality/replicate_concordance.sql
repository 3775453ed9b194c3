WITH reruns AS (
    SELECT row_id, patient_id,
           lag(row_id) OVER (PARTITION BY patient_id ORDER BY row_id) AS previous_row_id
    FROM expression_rows
    QUALIFY previous_row_id IS NOT NULL
)
SELECT reruns.*, count(x.log_value - y.log_value) AS n_shared,
       CASE WHEN n_shared >= 3 THEN nullif(corr(x.log_value, y.log_value), 'NaN') END
           AS correlation,
       avg(abs(x.log_value - y.log_value)) AS mean_abs_diff
FROM reruns
LEFT JOIN stored_cells x ON x.row_id = reruns.row_id
LEFT JOIN stored_cells y ON y.row_id = previous_row_id AND y.pos = x.pos
GROUP BY reruns.row_id, reruns.patient_id, previous_row_id
