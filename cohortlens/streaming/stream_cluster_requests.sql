SELECT request_id, plain AS cluster_id, rank, t_score
FROM plain_requests LEFT JOIN stored_ranking ON stored_ranking.cluster_id = plain
WHERE kind = 'cluster'
