WITH counts AS (
    SELECT cluster_id, n_universe AS n, ceil(n_universe / 10)::BIGINT AS k, count(*) AS n_genes,
           count(*) FILTER (rank <= ceil(n_universe / 10)) AS n_hits
    FROM distinct_members JOIN gene_ranking USING (gene_id)
    GROUP BY cluster_id, n_universe
)
SELECT cluster_id, n_genes, n_hits, (n_hits / n_genes) / (k / n) AS fold,
       list_sum([
           exp(
               lgamma(k + 1) - lgamma(h + 1) - lgamma(k - h + 1)
               + lgamma(n - k + 1) - lgamma(n_genes - h + 1) - lgamma(n - k - n_genes + h + 1)
               - lgamma(n + 1) + lgamma(n_genes + 1) + lgamma(n - n_genes + 1)
           )
           FOR h IN generate_series(n_hits, least(n_genes, k))
       ]) AS p_value
FROM counts
