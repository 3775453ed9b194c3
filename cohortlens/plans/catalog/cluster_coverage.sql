SELECT cluster_id, count(gene) AS n_members, count(DISTINCT gene) AS n_distinct,
       count(DISTINCT gene) FILTER (as_written) AS n_measured,
       count(DISTINCT gene) FILTER (trimmed AND NOT as_written) AS n_padded,
       n_measured / nullif(n_distinct, 0) AS coverage
FROM (
    SELECT cluster_id, nullif(gene_id, '') AS gene,
           gene_id IN (SELECT gene_id FROM gene_columns) AS as_written,
           trim(gene_id, ' ') IN (SELECT gene_id FROM gene_columns) AS trimmed
    FROM listed_members
)
GROUP BY cluster_id
