SELECT gene_id, coalesce(sum(weight), 0)::BIGINT AS total, count(*) AS n_credits
FROM (SELECT unnest([src_gene, dst_gene]) AS gene_id, weight FROM gene_links)
WHERE gene_id IS NOT NULL
GROUP BY gene_id
