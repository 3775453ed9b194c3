WITH stored AS (
    SELECT cluster_id, coalesce(list(gene_id ORDER BY gene_id) FILTER (gene_id <> ''), []) AS before
    FROM listed_members
    GROUP BY cluster_id
),
released AS (
    SELECT cluster_id,
           coalesce(list(gene_id ORDER BY gene_id) FILTER (gene_id <> ''), []) AS offered
    FROM file_members
    GROUP BY cluster_id
)
SELECT cluster_id,
       CASE
           WHEN before IS NULL THEN 'added' WHEN offered IS NULL THEN 'kept'
           WHEN before = offered THEN 'same' ELSE 'changed'
       END AS change,
       coalesce(array_to_string(after, ';'), '') AS members,
       len([gene FOR gene IN list_distinct(after) IF list_contains(before, gene) IS NOT TRUE])
           AS n_gained,
       coalesce(len([gene FOR gene IN list_distinct(before) IF NOT list_contains(after, gene)]), 0)
           AS n_lost
FROM (SELECT *, coalesce(offered, before) AS after FROM stored FULL JOIN released
    USING (cluster_id))
