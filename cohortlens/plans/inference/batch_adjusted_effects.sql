WITH demeaned AS (
    SELECT cluster_id, batch_id, score - avg(score) OVER batch AS y,
           (arm = 'case')::INT - avg((arm = 'case')::INT) OVER batch AS x
    FROM arm_row_scores
    WINDOW batch AS (PARTITION BY cluster_id, batch_id)
),
slopes AS (
    SELECT cluster_id, fsum(x * y) / fsum(x * x) AS effect
    FROM demeaned
    GROUP BY cluster_id
    HAVING fsum(x * x) > 0
)
SELECT cluster_id, count(*) AS n, count(DISTINCT batch_id) AS n_batches, effect,
       sqrt(fsum((y - effect * x) ^ 2) / nullif(n - n_batches - 1, 0) / fsum(x * x)) AS std_error
FROM demeaned JOIN slopes USING (cluster_id)
GROUP BY cluster_id, effect
