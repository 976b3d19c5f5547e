SELECT ano, uf, class AS combustivel,
    CASE WHEN count(f.quantidade) = count(*) THEN sum(f.quantidade) END AS quantidade,
    count(*) AS lines, count(*) - count(f.quantidade) AS blanks
FROM marked_fuel_lines f
WHERE ano IS NOT NULL AND uf IS NOT NULL AND class IS NOT NULL AND NOT placeholder
GROUP BY ano, uf, class
