WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), word_windows AS (
    SELECT doc_id, place, sha256(array_to_string(words[place:place + 49], ' ')) AS phrase
    FROM split, unnest(range(1, len(words) - 48)) AS places (place)
), repeats AS (
    SELECT doc_id, place FROM word_windows QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats
), placed_words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), remaining AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM placed_words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN remaining USING (doc_id)
