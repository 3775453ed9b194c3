WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split
), windows AS (
    SELECT doc_id, place,
        line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS passage
    FROM numbered
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, place
    FROM windows
    WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 3)) AS place, true AS removed FROM later
), cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text,
        count(*) AS n_lines,
        count(removed) AS n_removed
    FROM numbered LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
