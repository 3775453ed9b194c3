SELECT k, rank, cluster_id, t_score
FROM (SELECT DISTINCT plain::DOUBLE AS k FROM plain_requests WHERE kind = 'top_k')
JOIN stored_ranking ON rank <= k
