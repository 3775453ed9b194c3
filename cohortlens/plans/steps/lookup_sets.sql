SELECT line_id, cluster_id, count(position) > 0 AS found, count(*) FILTER (position = 1) AS n_rows,
       CASE WHEN found THEN coalesce(string_agg(nullif(gene_id, ''), ';' ORDER BY gene_id), '') END
           AS members
FROM file_entries LEFT JOIN listed_members USING (cluster_id)
GROUP BY line_id, cluster_id
