WITH names AS (
    SELECT pos, gene_id AS name FROM gene_columns
    UNION ALL VALUES (0, 'PATIENT_ID'), (1, 'DIAGNOSIS')
),
samples AS (
    SELECT row_id, diagnosis, [patient_id, diagnosis] || cells AS fields,
           unnest([coalesce(cohort, 'other'), 'tagged']) AS matrix
    FROM expression_rows LEFT JOIN cohorts USING (diagnosis)
),
items AS (
    SELECT matrix, pos, name, row_id,
           CASE
               WHEN matrix = 'tagged' AND pos >= 2
                   THEN concat('(', fields[pos + 1], ';', diagnosis, ')')
               ELSE coalesce(fields[pos + 1], '')
           END AS item
    FROM (SELECT *, unnest(['nci', 'mci', 'ad', 'other', 'tagged']) AS matrix FROM names)
    LEFT JOIN samples USING (matrix)
),
lines AS (
    SELECT matrix, row_number() OVER (PARTITION BY matrix ORDER BY pos) - 1 AS pos,
           list_transform(
               list_prepend(name, list(item ORDER BY row_id) FILTER (row_id IS NOT NULL)),
               lambda item: replace(replace(replace(
                   regexp_replace(item, '%(2C|0D|0A|25)', '%25\1', 'g'),
                   ',', '%2C'), chr(13), '%0D'), chr(10), '%0A')
           ) AS items
    FROM items
    GROUP BY matrix, items.pos, name
)
SELECT matrix, pos, block, items[block + 1 : block + 256] AS items
FROM (SELECT *, unnest(range(0, len(items), 256)) AS block FROM lines)
