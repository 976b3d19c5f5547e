WITH states AS (
    SELECT ano, uf, sum(fuel) AS fuel_total, sum(types) AS type_total, bool_or(void) AS voids_year
    FROM (
        SELECT ano, uf, quantidade AS fuel, NULL AS types, false AS void FROM summarize_fuel
        UNION ALL
        SELECT ano, uf, NULL, qtde, qtde IS NULL FROM summarize_types
    )
    GROUP BY ano, uf
), others AS (
    SELECT s.*, max(k.fator_correcao_frota) AS factor, CASE WHEN NOT bool_or(o.voids_year)
        THEN sum(o.fuel_total) / nullif(sum(o.type_total), 0) END AS factor_without
    FROM states s
    LEFT JOIN states o ON o.ano = s.ano AND o.uf IS DISTINCT FROM s.uf
    LEFT JOIN correction_factor k ON k.ano = s.ano
    GROUP BY s.ano, s.uf, s.fuel_total, s.type_total, s.voids_year
)
SELECT *, factor - factor_without AS influence FROM others
