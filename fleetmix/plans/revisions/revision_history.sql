SELECT revision_id, ano, uf, municipio, combustivel,
    (row_number() OVER history)::INTEGER AS version,
    revised_at AS valid_from, lead(revised_at) OVER history AS valid_to, withdrawn, quantidade,
    CASE WHEN row_number() OVER history = 1 THEN published ELSE lag(quantidade) OVER history END
        AS replaced
FROM distinct_revisions
WINDOW history AS (PARTITION BY ano, uf, municipio, combustivel ORDER BY revised_at, revision_id)
