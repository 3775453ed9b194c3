SELECT row_id, CASE WHEN bool_and(isfinite(cell) IS TRUE) THEN sum(cell) END AS score,
       score * score AS score_sq
FROM gene_panel UNPIVOT INCLUDE NULLS (cell FOR gene IN (COLUMNS('^g[0-9]+$')))
GROUP BY row_id
