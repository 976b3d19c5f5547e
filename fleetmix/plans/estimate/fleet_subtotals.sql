SELECT ano, grouping(uf, tipo, combustivel)::INTEGER AS level, uf, tipo, combustivel,
    count(*) AS cells, count(*) - count(f.qtde) AS null_cells,
    CASE WHEN count(f.qtde) = count(*) THEN sum(f.qtde) END AS qtde,
    coalesce(sum(f.qtde), 0) AS known_qtde
FROM assemble_fleet f
GROUP BY ano, CUBE (uf, tipo, combustivel)
