SELECT pos, gene_id, count(value) AS n_numbers, count(row_id) - count(value) AS n_missing,
       (SELECT count(*) FROM expression_rows) - count(row_id) AS n_absent,
       count(*) FILTER (value = 0) AS n_zero, min(value) AS min_value,
       median(value) AS median_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM gene_columns LEFT JOIN stored_cells USING (pos, gene_id)
GROUP BY pos, gene_id
