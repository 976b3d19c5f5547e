SELECT ano, uf, municipio, combustivel,
    CASE WHEN count(quantidade) = count(*) THEN sum(quantidade) END AS quantidade
FROM marked_fuel_lines
GROUP BY ano, uf, municipio, combustivel
