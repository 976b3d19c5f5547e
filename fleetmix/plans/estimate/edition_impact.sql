WITH cells AS (
    SELECT ano, uf, tipo, combustivel, qtde AS was, NULL AS now FROM assemble_fleet
    UNION ALL
    SELECT ano, uf, tipo, combustivel, NULL, qtde FROM refresh_fleet_years
)
SELECT ano, uf, tipo, combustivel, max(was) AS qtde_before, max(now) AS qtde_after,
    max(now) - max(was) AS change
FROM cells
GROUP BY ano, uf, tipo, combustivel
HAVING max(was) IS DISTINCT FROM max(now)
