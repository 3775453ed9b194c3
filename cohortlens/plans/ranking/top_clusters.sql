SELECT rank, cluster_id, t_score FROM file_ranking WHERE rank <= 10
