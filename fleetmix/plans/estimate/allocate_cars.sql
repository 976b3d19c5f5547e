WITH granted AS (
    SELECT *, CASE
        WHEN claim + ethanol + gas IS NULL THEN NULL
        WHEN claim > fleet OR ethanol + gas + claim > fleet THEN fleet - ethanol - gas
        ELSE round_even(claim, 0) + 0 END AS flex
    FROM flex_claims WHERE tipo = 'AUTOMOVEL'
)
SELECT ano, uf, flex AS automovel_flex,
    CASE WHEN flex IS NOT NULL THEN greatest(fleet - ethanol - flex - gas, 0) END
        AS automovel_gasolina,
    ethanol AS automovel_alcool, gas AS automovel_gnv, eletrico AS automovel_eletrico
FROM granted
