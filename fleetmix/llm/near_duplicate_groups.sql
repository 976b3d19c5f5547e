WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 1], ' ') AS shingle
    FROM split, unnest(range(1, greatest(len(words), 2))) AS places (place)
    WHERE len(words) > 0
), set_sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one_id, other_id
    FROM shared
    JOIN set_sizes AS one ON one.doc_id = one_id
    JOIN set_sizes AS other ON other.doc_id = other_id
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
), reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other_id FROM reachable JOIN links ON reached = one_id
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM set_sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
