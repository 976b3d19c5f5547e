WITH lines AS (
    SELECT ano, uf, municipio, combustivel, quantidade,
        CASE WHEN count(quantidade) OVER place = count(*) OVER place
            THEN sum(quantidade) OVER place END AS total
    FROM marked_fuel_lines
    WINDOW place AS (PARTITION BY ano, uf, municipio)
)
SELECT *, quantidade / nullif(total, 0) AS share FROM lines
