-- Every type line, with a blank count as null, and flags for kept types and placeholder states.
SELECT t.ano, t.uf, t.municipio, t.tipo,
    CASE WHEN isfinite(t.qtde) THEN t.qtde END AS qtde,
    k.tipo IS NOT NULL AS kept,
    p.uf IS NOT NULL AS placeholder
FROM type_raw t
LEFT JOIN (SELECT DISTINCT tipo FROM valid_pairs) k ON k.tipo = t.tipo
LEFT JOIN placeholder_states p ON p.uf = t.uf
