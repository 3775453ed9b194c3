-- Relations shared by the SQL definitions of the jobs. A definition evaluates only those it names.
WITH RECURSIVE
cohorts(diagnosis, cohort, arm) AS (
    VALUES ('1', 'nci', 'control'), ('2', 'mci', NULL), ('3', 'mci', NULL),
           ('4', 'ad', 'case'), ('5', 'ad', 'case')
),
arms AS (SELECT diagnosis, arm FROM cohorts WHERE arm IS NOT NULL),

-- Every distinct cell text that is a number, with that number and its log value.
cell_texts AS (
    SELECT unnest(cells) AS raw_value FROM expression_rows
    UNION SELECT unnest(string_split(line, ',')) FROM matrix_lines
    UNION SELECT unnest(string_split(line, ',')) FROM lab_lines
    UNION SELECT raw_value FROM gene_readings
),
numbers AS (
    SELECT raw_value, bare_text, value, log2(1 + greatest(value, 0)) AS log_value
    FROM (
        SELECT raw_value,
               regexp_extract(
                   raw_value,
                   '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$',
                   1
               ) AS bare_text,
               try_cast(bare_text AS DOUBLE) AS value
        FROM cell_texts
    )
    WHERE isfinite(value)
),

-- The raw matrix file. The trimmed fields lack the white space around the last one.
file_lines AS (
    SELECT line_id, line, string_split(line, ',') AS fields,
           list_append(
               fields[:len(fields) - 1],
               regexp_replace(fields[-1], '^[[:space:]]+|[[:space:]]+$', '', 'g')
           ) AS trimmed_fields
    FROM matrix_lines
),
file_header AS (SELECT * FROM file_lines ORDER BY line_id LIMIT 1),
file_columns AS (
    SELECT generate_subscripts(fields, 1) - 1 AS pos, unnest(fields) AS name,
           unnest(trimmed_fields) AS trimmed_name
    FROM file_header
),
file_rows AS (
    SELECT *, fields[1] AS patient_id, fields[2] AS diagnosis
    FROM file_lines
    WHERE len(fields) >= 2 AND line <> (SELECT line FROM file_header)
),
file_fields AS (
    SELECT line_id, patient_id, diagnosis, generate_subscripts(fields, 1) - 1 AS pos,
           unnest(fields) AS raw_value, unnest(trimmed_fields) AS trimmed_value
    FROM file_rows
),
file_cells AS (
    SELECT line_id, patient_id, diagnosis, pos, name AS gene_id, raw_value, value
    FROM file_fields JOIN file_columns USING (pos) LEFT JOIN numbers USING (raw_value)
    WHERE pos >= 2
),
-- The data lines of the five transposed outputs, with their places in them.
export_slots AS (
    SELECT *, row_number() OVER (PARTITION BY matrix ORDER BY line_id) AS slot
    FROM (
        SELECT line_id, trimmed_fields[2] AS code,
               unnest([coalesce(cohort, 'other'), 'tagged']) AS matrix
        FROM file_rows LEFT JOIN cohorts ON cohorts.diagnosis = trimmed_fields[2]
    )
),
export_items AS (
    SELECT matrix, pos, slot, trimmed_value AS item,
           CASE WHEN matrix = 'tagged' AND pos >= 2 THEN code END AS tag
    FROM (SELECT *, unnest(range((SELECT len(fields) FROM file_header))) AS pos FROM export_slots)
    LEFT JOIN file_fields USING (line_id, pos)
    UNION ALL
    SELECT unnest(['nci', 'mci', 'ad', 'other', 'tagged']), pos, 0, trimmed_name, NULL
    FROM file_columns
),
export_lines AS (
    SELECT matrix, pos,
           string_agg(
               CASE WHEN tag IS NULL THEN concat(item, ',')
                   ELSE concat('(', item, ';', tag, '),') END,
               '' ORDER BY slot
           ) AS line
    FROM export_items
    GROUP BY matrix, pos
),

-- The raw catalogue file.
file_entries AS (
    SELECT line_id, fields[1] AS cluster_id, fields[2] AS cluster_name, fields[3] AS synonyms,
           fields[4] AS organism, fields[5] AS members
    FROM (
        SELECT line_id,
               [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
                    AS fields
        FROM cluster_lines
        WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){5,}')
          AND line <> (SELECT arg_min(line, line_id) FROM cluster_lines)
    )
),
file_members AS (
    SELECT line_id, cluster_id, generate_subscripts(pieces, 1) AS position,
           unnest(pieces) AS gene_id
    FROM (SELECT *, string_split(members, ';') AS pieces FROM file_entries)
),
file_scores AS (
    SELECT cluster_id, patient_id, diagnosis, arm, fsum(coalesce(value, 0)) AS score
    FROM file_cells JOIN arms USING (diagnosis) JOIN file_members USING (gene_id)
    GROUP BY ALL
),
file_report AS (
    SELECT cluster_id,
           avg(score) FILTER (arm = 'case') AS mean_case,
           avg(score) FILTER (arm = 'control') AS mean_control,
           count(score) FILTER (arm = 'case') AS n_case,
           count(score) FILTER (arm = 'control') AS n_control,
           stddev_pop(score) FILTER (arm = 'case') AS std_case,
           stddev_pop(score) FILTER (arm = 'control') AS std_control,
           (mean_case - mean_control)
               / nullif(sqrt(std_case ^ 2 / n_case + std_control ^ 2 / n_control), 0) AS t_score
    FROM file_scores
    GROUP BY cluster_id
),
file_ranking AS (
    SELECT row_number() OVER (ORDER BY round(t_score, 6) DESC NULLS LAST, cluster_id) AS rank, *
    FROM file_report
),

-- The stored matrix and catalogue.
stored_cells AS (
    SELECT row_id, patient_id, diagnosis, batch_id, measured_at, pos, gene_id, raw_value, value,
           log_value, coalesce(cohort, 'other') AS cohort, arm
    FROM (
        SELECT * EXCLUDE (cells), generate_subscripts(cells, 1) + 1 AS pos,
               unnest(cells) AS raw_value
        FROM expression_rows
    )
    JOIN gene_columns USING (pos)
    LEFT JOIN numbers USING (raw_value)
    LEFT JOIN cohorts USING (diagnosis)
),
listed_members AS (
    SELECT cluster_id, generate_subscripts(pieces, 1) AS position, unnest(pieces) AS gene_id
    FROM (SELECT cluster_id, string_split(coalesce(members, ''), ';') AS pieces FROM gene_clusters)
),
distinct_members AS (SELECT DISTINCT cluster_id, gene_id FROM listed_members),
member_cells AS (SELECT * FROM stored_cells JOIN listed_members USING (gene_id)),
subject_scores AS (
    SELECT cluster_id, patient_id, diagnosis, cohort, arm, fsum(coalesce(value, 0)) AS score,
           count(*) AS n_cells, count(*) - count(value) AS n_missing
    FROM member_cells
    GROUP BY ALL
),
arm_scores AS (SELECT * FROM subject_scores WHERE arm IS NOT NULL),
arm_row_scores AS (
    SELECT cluster_id, row_id, batch_id, arm, fsum(coalesce(value, 0)) AS score
    FROM member_cells
    WHERE arm IS NOT NULL
    GROUP BY ALL
),
stored_report AS (
    SELECT cluster_id,
           avg(score) FILTER (arm = 'case') AS mean_case,
           avg(score) FILTER (arm = 'control') AS mean_control,
           count(score) FILTER (arm = 'case') AS n_case,
           count(score) FILTER (arm = 'control') AS n_control,
           stddev_pop(score) FILTER (arm = 'case') AS std_case,
           stddev_pop(score) FILTER (arm = 'control') AS std_control,
           (mean_case - mean_control)
               / nullif(sqrt(std_case ^ 2 / n_case + std_control ^ 2 / n_control), 0) AS t_score
    FROM arm_scores
    GROUP BY cluster_id
),
stored_ranking AS (
    SELECT row_number() OVER (ORDER BY round(t_score, 6) DESC NULLS LAST, cluster_id) AS rank, *
    FROM stored_report
),
-- The genes with a defined t over all of their columns.
gene_ranking AS (
    SELECT row_number() OVER (ORDER BY round(t_score, 6) DESC, gene_id) AS rank, gene_id, t_score,
           count(*) OVER () AS n_universe
    FROM (
        SELECT gene_id, $t_score AS t_score
        FROM (SELECT gene_id, arm, value AS score FROM stored_cells)
        GROUP BY gene_id
    )
    WHERE t_score IS NOT NULL
),
-- Pearson's correlation of the log values of every two gene columns for which it is defined.
column_correlations AS (
    SELECT a.pos AS pos_a, b.pos AS pos_b, count(*) AS n_rows,
           corr(a.log_value, b.log_value) AS correlation
    FROM stored_cells a JOIN stored_cells b ON a.row_id = b.row_id AND a.pos < b.pos
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY ALL
    HAVING n_rows >= 3 AND isfinite(correlation)
),
-- The pairs of clusters that share at least half of their combined genes.
gene_sets AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size
    FROM distinct_members WHERE gene_id <> ''
),
strong_overlaps AS (
    SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS n_shared,
           n_shared / (a.size + b.size - n_shared) AS jaccard
    FROM gene_sets a JOIN gene_sets b ON a.gene_id = b.gene_id AND a.cluster_id < b.cluster_id
    GROUP BY cluster_a, cluster_b, a.size, b.size
    HAVING jaccard >= 0.5
),

-- Requests, with the plain form of an integer argument.
plain_requests AS (
    SELECT request_id, kind,
           CASE
               WHEN NOT regexp_full_match(argument, '[[:space:]]*[+-]?[0-9]+[[:space:]]*') THEN NULL
               WHEN NOT regexp_matches(argument, '[1-9]') THEN '0'
               ELSE regexp_replace(argument, '^[[:space:]]*\+?(-?)0*([0-9]+)[[:space:]]*$', '\1\2')
           END AS plain
    FROM report_requests
)
