WITH entries AS (
    SELECT cluster_id, count(*) FILTER (position = 1) AS n_rows,
           coalesce(string_agg(gene_id, ';' ORDER BY gene_id) FILTER (gene_id <> ''), '') AS members
    FROM listed_members
    GROUP BY cluster_id
)
SELECT request_id, plain AS cluster_id, entries.n_rows IS NOT NULL AS found,
       coalesce(entries.n_rows, 0) AS n_rows, members
FROM plain_requests LEFT JOIN entries ON entries.cluster_id = plain
WHERE kind = 'cluster'
