WITH panel AS (
    SELECT a.ano, a.year, a.uf, a.municipio, b.vehicles AS size_before, a.vehicles AS size_after
    FROM municipal_fleets a
    JOIN municipal_fleets b ON b.uf = a.uf AND b.municipio = a.municipio AND b.year = a.year - 1
    WHERE a.vehicles > 0 AND b.vehicles > 0
)
SELECT p.ano, p.uf, c.class AS combustivel, count(*) AS municipalities,
    sum(coalesce(b.quantidade, 0)) / sum(size_before) AS share_before,
    sum(coalesce(a.quantidade, 0) / size_after * size_before) / sum(size_before)
        AS share_fixed_weights,
    sum(coalesce(a.quantidade, 0)) / sum(size_after) AS share_after
FROM panel p
JOIN (SELECT DISTINCT class FROM fuel_classes) c ON true
LEFT JOIN municipal_class_totals a
    ON a.uf = p.uf AND a.municipio = p.municipio AND a.combustivel = c.class AND a.year = p.year
LEFT JOIN municipal_class_totals b
    ON b.uf = p.uf AND b.municipio = p.municipio AND b.combustivel = c.class AND b.year = p.year - 1
GROUP BY p.ano, p.uf, c.class
