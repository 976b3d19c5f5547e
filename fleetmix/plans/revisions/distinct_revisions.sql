-- Each revision once, with a blank or withdrawn count as null, and its key's published count.
SELECT DISTINCT r.revision_id, r.ano, r.uf, r.municipio, r.combustivel, r.withdrawn,
    r.revised_at, r.received_at,
    CASE WHEN isfinite(r.quantidade) AND NOT r.withdrawn THEN r.quantidade END AS quantidade,
    k.quantidade AS published
FROM fuel_revisions r
LEFT JOIN published_key_counts k
    ON k.ano IS NOT DISTINCT FROM r.ano AND k.uf IS NOT DISTINCT FROM r.uf
    AND k.municipio IS NOT DISTINCT FROM r.municipio
    AND k.combustivel IS NOT DISTINCT FROM r.combustivel
