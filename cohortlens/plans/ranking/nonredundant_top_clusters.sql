WITH RECURSIVE ordered AS MATERIALIZED (
    SELECT rank, cluster_id, t_score, list(DISTINCT gene_id) AS genes
    FROM stored_ranking JOIN distinct_members USING (cluster_id) JOIN gene_columns USING (gene_id)
    WHERE t_score IS NOT NULL
    GROUP BY rank, cluster_id, t_score
),
-- One step per cluster, carrying the clusters kept so far.
walk(rank, covered_by, so_far) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, []::STRUCT(id VARCHAR, genes VARCHAR[])[]
    UNION ALL
    SELECT rank, holder,
           CASE WHEN holder IS NULL THEN list_append(so_far, {id: cluster_id, genes: genes})
               ELSE so_far END
    FROM (
        SELECT ordered.*, so_far,
               [better.id FOR better IN so_far
                IF 2 * len(list_intersect(better.genes, ordered.genes)) >= len(ordered.genes)][1]
                    AS holder
        FROM walk JOIN ordered ON ordered.rank = walk.rank + 1
    )
)
SELECT cluster_id, t_score, covered_by IS NULL AS kept, covered_by
FROM ordered JOIN walk USING (rank)
