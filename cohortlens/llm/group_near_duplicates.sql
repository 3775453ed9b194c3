WITH RECURSIVE folded AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM folded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n_shared
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT src, dst
    FROM shared JOIN sizes AS a ON a.doc_id = src JOIN sizes AS b ON b.doc_id = dst
    WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
