SELECT ano, uf, tipo, CASE WHEN count(qtde) = count(*) THEN sum(qtde) END AS qtde
FROM marked_type_lines
WHERE kept AND NOT placeholder
GROUP BY ano, uf, tipo
