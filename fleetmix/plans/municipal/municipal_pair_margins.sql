-- The type and class total behind each valid pair, for the municipalities in both tallies.
SELECT m.ano, m.uf, m.municipio, p.tipo, p.combustivel,
    coalesce(t.qtde, 0) AS of_type, coalesce(f.quantidade, 0) AS of_class
FROM municipal_tally_gap m
JOIN valid_pairs p ON m.presence = 'both'
LEFT JOIN municipal_type_totals t
    ON t.ano = m.ano AND t.uf = m.uf AND t.municipio = m.municipio AND t.tipo = p.tipo
LEFT JOIN municipal_class_totals f
    ON f.ano = m.ano AND f.uf = m.uf AND f.municipio = m.municipio AND f.combustivel = p.combustivel
