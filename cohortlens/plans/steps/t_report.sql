SELECT cluster_id, t_score, mean_case, mean_control, n_case, n_control, std_case, std_control
FROM stored_report
