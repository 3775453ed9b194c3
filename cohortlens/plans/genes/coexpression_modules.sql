WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([pos_a, pos_b]) AS pos, unnest([pos_b, pos_a]) AS neighbour
    FROM column_correlations
    WHERE round(correlation, 6) >= 0.7
),
reachable(origin, pos) AS (
    SELECT pos, pos FROM gene_columns
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (pos)
)
SELECT pos, gene_id, min(origin) AS module_id, count(*) AS module_size
FROM reachable JOIN gene_columns USING (pos)
GROUP BY pos, gene_id
