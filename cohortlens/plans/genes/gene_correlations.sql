SELECT pos_a, pos_b, a.gene_id AS gene_a, b.gene_id AS gene_b, n_rows, correlation
FROM column_correlations JOIN gene_columns a ON a.pos = pos_a JOIN gene_columns b ON b.pos = pos_b
WHERE abs(round(correlation, 6)) >= 0.5
