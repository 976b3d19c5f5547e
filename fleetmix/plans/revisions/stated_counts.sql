-- Everything ever stated about a key: its published count, then its revisions.
SELECT ano, uf, municipio, combustivel, quantidade, revision_id, withdrawn, revised_at,
    strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS month
FROM distinct_revisions
UNION ALL
SELECT *, NULL, false, NULL, '' FROM published_key_counts
