-- Cars' and utility vehicles' unrounded shares of their state's flex vehicles.
WITH claimants AS (
    SELECT *, CASE WHEN count(quantidade) OVER state = count(*) OVER state
        THEN sum(quantidade) OVER state END AS together
    FROM remove_electric
    WHERE tipo IN ('AUTOMOVEL', 'UTILITARIO')
    WINDOW state AS (PARTITION BY ano, uf)
)
SELECT c.ano, c.uf, c.tipo, c.quantidade AS fleet, c.eletrico, p.ethanol, p.gas,
    (c.quantidade / nullif(c.together, 0)) * p.flex AS claim
FROM claimants c
LEFT JOIN fuel_pools p ON p.ano = c.ano AND p.uf = c.uf
