WITH contrasted AS (
    SELECT contrast, cluster_id, score,
           CASE cohort
               WHEN split_part(contrast, '_', 1) THEN 'case'
               WHEN split_part(contrast, '_', 2) THEN 'control'
           END AS arm
    FROM (SELECT *, unnest(['ad_nci', 'mci_nci', 'ad_mci']) AS contrast FROM subject_scores)
    WHERE cohort <> 'other'
),
report AS (
    SELECT contrast, cluster_id, $t_score AS t_score,
           count(*) FILTER (arm = 'case') AS n_case, count(*) FILTER (arm = 'control') AS n_control
    FROM contrasted
    GROUP BY contrast, cluster_id
)
SELECT contrast, cluster_id,
       row_number() OVER (
           PARTITION BY contrast ORDER BY round(t_score, 6) DESC NULLS LAST, cluster_id
       ) AS rank,
       t_score, n_case, n_control
FROM report
