SELECT t.ano, t.uf, t.tipo, round_even(t.qtde * k.fator_correcao_frota, 0) + 0 AS qtde
FROM summarize_types t
LEFT JOIN correction_factor k ON k.ano = t.ano
