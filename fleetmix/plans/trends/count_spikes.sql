SELECT t.ano, t.uf, t.municipio, t.tipo, t.qtde, p.qtde AS previous_qtde, n.qtde AS next_qtde,
    t.qtde / greatest(p.qtde, n.qtde) AS ratio
FROM municipal_type_totals t
JOIN municipal_type_totals p
    ON p.uf = t.uf AND p.municipio = t.municipio AND p.tipo = t.tipo AND p.year = t.year - 1
JOIN municipal_type_totals n
    ON n.uf = t.uf AND n.municipio = t.municipio AND n.tipo = t.tipo AND n.year = t.year + 1
WHERE p.qtde > 0 AND n.qtde > 0 AND t.qtde > 5 * greatest(p.qtde, n.qtde)
