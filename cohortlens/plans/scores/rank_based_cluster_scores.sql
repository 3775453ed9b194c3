WITH percentiles AS (
    SELECT row_id, gene_id,
           (rank() OVER ascending + count(*) OVER ascending) / 2 / count(*)
               OVER (PARTITION BY row_id)
               AS percentile
    FROM stored_cells
    WHERE value IS NOT NULL
    WINDOW ascending AS (PARTITION BY row_id ORDER BY value)
)
SELECT cluster_id, row_id, count(*) AS n_genes, avg(percentile) AS score
FROM percentiles JOIN distinct_members USING (gene_id)
GROUP BY cluster_id, row_id
