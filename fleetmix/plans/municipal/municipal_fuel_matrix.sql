WITH totals AS (
    SELECT ano, uf, municipio, class,
        CASE WHEN count(quantidade) = count(*) THEN sum(quantidade) END AS total
    FROM marked_fuel_lines
    WHERE class IS NOT NULL AND ano IS NOT NULL AND uf IS NOT NULL AND municipio IS NOT NULL
        AND NOT placeholder
    GROUP BY ano, uf, municipio, class
)
SELECT ano, uf, municipio,
    max(total) FILTER (class = 'Álcool') AS alcool, max(total) FILTER (class = 'GNV') AS gnv,
    max(total) FILTER (class = 'Flex') AS flex, max(total) FILTER (class = 'Diesel') AS diesel,
    max(total) FILTER (class = 'Elétrico') AS eletrico,
    max(total) FILTER (class = 'Gasolina') AS gasolina
FROM totals
GROUP BY ano, uf, municipio
