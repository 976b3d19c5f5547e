-- The diesel that is left after all four heavy types, where each of the five figures exists.
SELECT c.ano, c.uf, max(p.diesel) - sum(c.qtde) AS residual_diesel
FROM apply_correction c
JOIN fuel_pools p ON p.ano = c.ano AND p.uf = c.uf
WHERE c.tipo IN ('CAMINHAO', 'CAMINHAO TRATOR', 'MICROONIBUS', 'ONIBUS')
GROUP BY c.ano, c.uf
HAVING count(c.qtde) = 4
