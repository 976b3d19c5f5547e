WITH cells AS (
    SELECT ano, uf, count(*) - count(qtde) AS null_cells,
        count(*) FILTER (qtde < 0) AS negative_cells
    FROM assemble_fleet GROUP BY ano, uf
)
SELECT s.*,
    CASE WHEN c.claim + c.ethanol + c.gas IS NOT NULL
        THEN c.claim > c.fleet OR c.ethanol + c.gas + c.claim > c.fleet END AS car_flex_capped,
    u.claim > u.fleet AS utility_flex_capped,
    d.residual_diesel
FROM cells s
LEFT JOIN flex_claims c ON c.ano = s.ano AND c.uf = s.uf AND c.tipo = 'AUTOMOVEL'
LEFT JOIN flex_claims u ON u.ano = s.ano AND u.uf = s.uf AND u.tipo = 'UTILITARIO'
LEFT JOIN spare_diesel d ON d.ano = s.ano AND d.uf = s.uf
