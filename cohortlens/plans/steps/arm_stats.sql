SELECT cluster_id, n_case, mean_case, std_case ^ 2 AS var_case,
       n_control, mean_control, std_control ^ 2 AS var_control, std_case, std_control
FROM stored_report
