SELECT t.ano, t.uf, t.municipio, t.combustivel, t.quantidade, p.quantidade AS previous,
    t.quantidade - p.quantidade AS change, t.quantidade / nullif(p.quantidade, 0) AS growth,
    max(t.quantidade) OVER (PARTITION BY t.uf, t.municipio, t.combustivel ORDER BY t.year) AS peak
FROM municipal_class_totals t
LEFT JOIN municipal_class_totals p
    ON p.uf = t.uf AND p.municipio = t.municipio AND p.combustivel = t.combustivel
    AND p.year = t.year - 1
