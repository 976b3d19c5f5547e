SELECT ano, uf, class AS combustivel, sum(quantidade) AS quantidade
FROM marked_fuel_lines f
WHERE ano IS NOT NULL AND uf IS NOT NULL AND class IS NOT NULL AND NOT placeholder
GROUP BY ano, uf, class
HAVING count(f.quantidade) = count(*)
