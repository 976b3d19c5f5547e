WITH granted AS (
    SELECT *, CASE WHEN claim > fleet THEN fleet ELSE round_even(claim, 0) + 0 END AS flex
    FROM flex_claims WHERE tipo = 'UTILITARIO'
)
SELECT ano, uf, flex AS utilitario_flex, fleet - flex AS utilitario_gasolina,
    eletrico AS utilitario_eletrico
FROM granted
