WITH parts AS (
    SELECT f.ano, f.uf, t.municipio, f.tipo, f.combustivel, f.qtde < 0 AS negative,
        round_even(abs(f.qtde), 0)::HUGEINT AS amount, round_even(t.qtde, 0)::HUGEINT AS weight
    FROM assemble_fleet f
    JOIN municipal_type_totals t
        ON t.ano = f.ano AND t.uf = f.uf AND lower(replace(t.tipo, ' ', '')) = f.tipo
    WHERE f.qtde IS NOT NULL AND round_even(t.qtde, 0) > 0
), quotas AS (
    SELECT *, (amount * weight) // sum(weight) OVER cell AS whole,
        (amount * weight) % sum(weight) OVER cell AS remainder
    FROM parts
    WINDOW cell AS (PARTITION BY ano, uf, tipo, combustivel)
), ranked AS (
    SELECT *, amount - sum(whole) OVER cell AS spare,
        row_number() OVER (cell ORDER BY remainder DESC, municipio) AS turn
    FROM quotas
    WINDOW cell AS (PARTITION BY ano, uf, tipo, combustivel)
)
SELECT ano, uf, municipio, tipo, combustivel,
    ((whole + (turn <= spare)::INTEGER) * CASE WHEN negative THEN -1 ELSE 1 END)::BIGINT AS qtde
FROM ranked
