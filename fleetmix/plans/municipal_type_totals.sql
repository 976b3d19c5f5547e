SELECT ano, ano::INTEGER AS year, uf, municipio, tipo, sum(qtde) AS qtde
FROM usable_type_lines
GROUP BY ano, uf, municipio, tipo
