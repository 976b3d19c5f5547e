SELECT ano, uf, municipio, combustivel, quantidade, revision_id
FROM stated_counts
QUALIFY NOT withdrawn AND 1 = row_number() OVER (
    PARTITION BY ano, uf, municipio, combustivel
    ORDER BY revised_at DESC NULLS LAST, revision_id DESC
)
