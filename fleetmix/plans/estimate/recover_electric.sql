SELECT ano, uf, tipo, eletrico
FROM remove_electric
WHERE tipo IN (SELECT tipo FROM valid_pairs WHERE combustivel = 'Elétrico')
