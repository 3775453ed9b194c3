WITH RECURSIVE links AS MATERIALIZED (
    SELECT cluster_a AS cluster_id, cluster_b AS neighbour FROM strong_overlaps
    UNION ALL
    SELECT cluster_b, cluster_a FROM strong_overlaps
),
reachable(origin, cluster_id) AS (
    SELECT cluster_id, cluster_id FROM gene_clusters
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (cluster_id)
)
SELECT cluster_id, min(origin) AS family_id, count(*) AS family_size
FROM reachable
GROUP BY cluster_id
