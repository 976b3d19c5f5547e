WITH by_state AS (
    WITH apply_correction AS (
        SELECT t.ano, t.uf, t.tipo, round_even(t.qtde * k.state_factor, 0) + 0 AS qtde
        FROM summarize_types t LEFT JOIN state_factors k ON k.ano = t.ano AND k.uf = t.uf
    )
    SELECT * FROM ($assemble_fleet)
)
SELECT n.ano, n.uf, n.tipo, n.combustivel, k.state_factor,
    s.qtde AS qtde_state, n.qtde AS qtde_national
FROM assemble_fleet n
JOIN by_state s
    ON s.ano IS NOT DISTINCT FROM n.ano AND s.uf IS NOT DISTINCT FROM n.uf
    AND s.tipo = n.tipo AND s.combustivel = n.combustivel
LEFT JOIN state_factors k ON k.ano = n.ano AND k.uf = n.uf
