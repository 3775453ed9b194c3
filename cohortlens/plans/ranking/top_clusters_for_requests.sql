SELECT request_id, rank, cluster_id, t_score
FROM plain_requests JOIN file_ranking ON rank <= plain[:30]::HUGEINT
WHERE kind = 'top_k'
