WITH limits AS (
    SELECT ano, uf, municipio, tipo, combustivel,
        greatest(of_type - (sum(of_class) OVER fuels - of_class), 0) AS at_least,
        least(of_type, of_class) AS at_most
    FROM municipal_pair_margins
    WINDOW fuels AS (PARTITION BY ano, uf, municipio, tipo)
)
SELECT *, at_least > at_most AS conflict FROM limits
