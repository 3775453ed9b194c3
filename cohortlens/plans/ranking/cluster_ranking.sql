SELECT rank, cluster_id, min(cluster_name) AS cluster_name, t_score
FROM stored_ranking JOIN gene_clusters USING (cluster_id)
GROUP BY rank, cluster_id, t_score
