SELECT rank, cluster_id, t_score, n_case, n_control FROM stored_ranking WHERE rank <= 50
