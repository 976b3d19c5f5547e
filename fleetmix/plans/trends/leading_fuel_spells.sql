WITH leaders AS (
    SELECT * FROM municipal_class_totals
    WHERE quantidade > 0
    QUALIFY row_number() OVER (
        PARTITION BY ano, uf, municipio ORDER BY quantidade DESC, combustivel
    ) = 1
), runs AS (
    SELECT *,
        year - row_number() OVER (PARTITION BY uf, municipio, combustivel ORDER BY year) AS run
    FROM leaders
), spells AS (
    SELECT uf, municipio, min(ano) AS first_ano, max(ano) AS last_ano, combustivel,
        count(*)::INTEGER AS years
    FROM runs GROUP BY uf, municipio, combustivel, run
)
SELECT *,
    lag(combustivel) OVER (PARTITION BY uf, municipio ORDER BY first_ano) AS previous_combustivel
FROM spells
