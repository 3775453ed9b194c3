WITH RECURSIVE links AS MATERIALIZED (
    SELECT gene_id, neighbour, weight / sum(weight) OVER (PARTITION BY gene_id) AS share
    FROM (
        SELECT unnest([src_gene, dst_gene]) AS gene_id, unnest([dst_gene, src_gene]) AS neighbour,
               weight
        FROM gene_links
        WHERE src_gene <> dst_gene AND weight > 0
    )
),
seeds AS MATERIALIZED (
    SELECT DISTINCT gene_id, greatest(t_score, 0) AS seed
    FROM links LEFT JOIN gene_ranking USING (gene_id)
),
spread(step, gene_id, heat) AS (
    SELECT 0, gene_id, seed FROM seeds
    UNION ALL
    SELECT step + 1, neighbour, 0.5 * seed + 0.5 * sum(heat * share)
    FROM spread JOIN links USING (gene_id) JOIN seeds ON seeds.gene_id = neighbour
    WHERE step < 10
    GROUP BY step, neighbour, seed
)
SELECT gene_id, heat FROM spread WHERE step = 10
