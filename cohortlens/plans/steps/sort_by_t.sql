SELECT cluster_id, t_score FROM stored_ranking ORDER BY rank
