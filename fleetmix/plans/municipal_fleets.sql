SELECT ano, year, uf, municipio, sum(quantidade) AS vehicles,
    sum(CASE WHEN combustivel = 'Elétrico' THEN quantidade ELSE 0 END) AS electric
FROM municipal_class_totals
GROUP BY ano, year, uf, municipio
