WITH trucks AS (
    SELECT *, CASE WHEN count(quantidade) OVER state = count(*) OVER state
        THEN sum(quantidade) OVER state END AS together
    FROM remove_electric
    WHERE tipo IN ('CAMINHONETE', 'CAMIONETA')
    WINDOW state AS (PARTITION BY ano, uf)
), granted AS (
    SELECT t.*,
        round_even(d.residual_diesel * (t.quantidade / nullif(t.together, 0)), 0) + 0 AS diesel
    FROM trucks t LEFT JOIN spare_diesel d ON d.ano = t.ano AND d.uf = t.uf
)
SELECT ano, uf,
    max(diesel) FILTER (tipo = 'CAMINHONETE') AS caminhonete_diesel,
    max(diesel) FILTER (tipo = 'CAMIONETA') AS camioneta_diesel,
    max(quantidade - diesel) FILTER (tipo = 'CAMINHONETE') AS caminhonete_gasolina,
    max(quantidade - diesel) FILTER (tipo = 'CAMIONETA') AS camioneta_gasolina,
    max(eletrico) FILTER (tipo = 'CAMINHONETE') AS caminhonete_eletrico,
    max(eletrico) FILTER (tipo = 'CAMIONETA') AS camioneta_eletrico
FROM granted
GROUP BY ano, uf
