WITH deviations AS (
    SELECT cluster_id, cohort, score,
           avg(score) OVER (PARTITION BY cluster_id, cohort) AS cohort_mean,
           avg(score) OVER (PARTITION BY cluster_id) AS overall_mean
    FROM subject_scores
    WHERE cohort <> 'other'
),
sums AS (
    SELECT cluster_id, count(*) AS n, count(DISTINCT cohort)::INT AS n_cohorts,
           fsum((cohort_mean - overall_mean) ^ 2) AS among,
           fsum((score - cohort_mean) ^ 2) AS inside
    FROM deviations
    GROUP BY cluster_id
)
SELECT cluster_id, n, n_cohorts,
       among / nullif(n_cohorts - 1, 0) / nullif(inside / nullif(n - n_cohorts, 0), 0) AS f_score,
       among / nullif(among + inside, 0) AS eta_squared
FROM sums
