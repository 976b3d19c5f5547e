WITH calendar AS (
    SELECT uf, municipio, tipo, unnest(range(min(year), max(year) + 1)) AS year
    FROM municipal_type_totals GROUP BY uf, municipio, tipo
), framed AS (
    SELECT c.*, t.qtde,
        last_value(t.qtde IGNORE NULLS) OVER rising AS low, max(t.year) OVER rising AS low_year,
        last_value(t.qtde IGNORE NULLS) OVER falling AS high, min(t.year) OVER falling AS high_year
    FROM calendar c
    LEFT JOIN municipal_type_totals t
        ON t.uf = c.uf AND t.municipio = c.municipio AND t.tipo = c.tipo AND t.year = c.year
    WINDOW rising AS (PARTITION BY c.uf, c.municipio, c.tipo ORDER BY c.year),
        falling AS (PARTITION BY c.uf, c.municipio, c.tipo ORDER BY c.year DESC)
)
SELECT uf, municipio, tipo, lpad(year::VARCHAR, 4, '0') AS ano,
    coalesce(f.qtde, low + (high - low) * (year - low_year) / (high_year - low_year)) AS qtde,
    f.qtde IS NULL AS filled
FROM framed f
