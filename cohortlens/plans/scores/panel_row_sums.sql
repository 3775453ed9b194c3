WITH panel_members AS (
    SELECT cluster_id, 'g' || gene_id AS gene
    FROM listed_members
    WHERE gene_id <> ''
    QUALIFY bool_and(gene_id IN (SELECT range::VARCHAR FROM range(101, 125)))
        OVER (PARTITION BY cluster_id)
)
SELECT cluster_id, row_id,
       CASE WHEN bool_and(isfinite(cell) IS TRUE) THEN sum(cell) END AS score,
       score * score AS score_sq
FROM (FROM gene_panel UNPIVOT INCLUDE NULLS (cell FOR gene IN (COLUMNS('^g[0-9]+$'))))
JOIN panel_members USING (gene)
GROUP BY cluster_id, row_id
