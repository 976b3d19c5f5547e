WITH fuel AS (
    SELECT ano, uf, municipio, vehicles AS fuel_total FROM municipal_fleets
), types AS (
    SELECT ano, uf, municipio, sum(qtde) AS type_total
    FROM usable_type_lines GROUP BY ano, uf, municipio
)
SELECT ano, uf, municipio,
    CASE WHEN fuel_total IS NULL THEN 'type_only' WHEN type_total IS NULL THEN 'fuel_only'
        ELSE 'both' END AS presence,
    fuel_total, type_total, fuel_total - type_total AS gap,
    fuel_total / nullif(type_total, 0) AS ratio
FROM fuel FULL JOIN types USING (ano, uf, municipio)
