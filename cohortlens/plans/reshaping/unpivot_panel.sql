SELECT row_id, gene[2:] AS gene_id, patient_id, coalesce(diagnosis::VARCHAR, 'NA') AS diagnosis,
       CASE WHEN isfinite(cell) THEN cell ELSE 0 END AS value,
       isfinite(cell) IS NOT TRUE AS is_missing
FROM gene_panel UNPIVOT INCLUDE NULLS (cell FOR gene IN (COLUMNS('^g[0-9]+$')))
