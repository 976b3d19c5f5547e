SELECT t.ano, t.uf, t.combustivel, t.quantidade AS tallied, sum(f.qtde) AS allocated,
    count(f.tipo) - count(f.qtde) AS null_cells, sum(f.qtde) - t.quantidade AS gap
FROM summarize_fuel t
LEFT JOIN assemble_fleet f
    ON f.ano = t.ano AND f.uf = t.uf AND f.combustivel = lower(strip_accents(t.combustivel))
GROUP BY t.ano, t.uf, t.combustivel, t.quantidade
