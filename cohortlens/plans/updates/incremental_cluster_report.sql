WITH months AS (
    SELECT DISTINCT strftime(make_timestamp(epoch_us(measured_at)), '%Y-%m') AS load_month
    FROM expression_rows
),
scores_so_far AS (
    SELECT load_month, cluster_id, patient_id, diagnosis, arm, fsum(coalesce(value, 0)) AS score
    FROM member_cells JOIN months
        ON strftime(make_timestamp(epoch_us(measured_at)), '%Y-%m') <= load_month
    WHERE arm IS NOT NULL
    GROUP BY ALL
)
SELECT load_month, cluster_id, count(*) FILTER (arm = 'case') AS n_case,
       count(*) FILTER (arm = 'control') AS n_control, $t_score AS t_score
FROM scores_so_far
GROUP BY load_month, cluster_id
