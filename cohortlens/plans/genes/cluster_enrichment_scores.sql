WITH clusters AS (
    SELECT cluster_id, count(*) AS n_genes, sum(abs(t_score)) AS total, list(gene_id) AS hits,
           unnest(generate_series(1, n_universe)) AS rank
    FROM distinct_members JOIN gene_ranking USING (gene_id)
    GROUP BY cluster_id, n_universe
    HAVING n_genes < n_universe AND total > 1e-9
),
walks AS (
    SELECT cluster_id, n_genes,
           sum(CASE WHEN list_contains(hits, gene_id) THEN abs(t_score) / total
                    ELSE -1 / (n_universe - n_genes) END)
               OVER (PARTITION BY cluster_id ORDER BY rank) AS height
    FROM clusters JOIN gene_ranking USING (rank)
)
SELECT cluster_id, n_genes, greatest(max(height), 0) AS es_up, least(min(height), 0) AS es_down
FROM walks
GROUP BY cluster_id, n_genes
