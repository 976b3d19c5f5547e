SELECT ano, uf, municipio, combustivel, count(*) AS lines,
    count(DISTINCT quantidade) + (count(quantidade) < count(*))::BIGINT AS distinct_counts,
    coalesce(sum(quantidade), 0) AS vehicles,
    coalesce(sum(quantidade) - sum(DISTINCT quantidade), 0) AS surplus
FROM marked_fuel_lines
GROUP BY ano, uf, municipio, combustivel
HAVING count(*) > 1
