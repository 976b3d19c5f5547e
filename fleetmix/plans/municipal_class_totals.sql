SELECT ano, ano::INTEGER AS year, uf, municipio, combustivel, sum(quantidade) AS quantidade
FROM usable_fuel_lines
GROUP BY ano, uf, municipio, combustivel
