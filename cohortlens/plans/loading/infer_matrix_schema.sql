SELECT pos, name AS column_name,
       CASE
           WHEN bool_and(regexp_full_match(raw_value, '[[:space:]]*[+-]?[0-9]{1,18}[[:space:]]*'))
               THEN 'bigint'
           WHEN count(value) = count(raw_value) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       (SELECT count(*) FROM file_rows) - count(raw_value) AS n_null,
       count(raw_value) AS n_filled
FROM file_columns
LEFT JOIN (SELECT * FROM file_fields WHERE raw_value NOT IN ('', 'NA', 'nan', 'NaN')) USING (pos)
LEFT JOIN numbers USING (raw_value)
GROUP BY pos, name
