WITH lines AS (
    SELECT 'fuel' AS tally, ano, uf, municipio, combustivel AS label, quantidade AS n,
        uf AS scope_state, class AS scope_class
    FROM marked_fuel_lines
    WHERE class IS NOT NULL AND ano IS NOT NULL AND uf IS NOT NULL AND NOT placeholder
    UNION ALL
    SELECT 'type', ano, uf, municipio, tipo, qtde, NULL, NULL
    FROM marked_type_lines
    WHERE kept AND NOT placeholder
), scoped AS (
    SELECT *, count(*) OVER scope - count(n) OVER scope AS blanks_in_scope,
        coalesce(sum(n) OVER scope, 0) AS vehicles_in_scope
    FROM lines
    WINDOW scope AS (PARTITION BY tally, ano, scope_state, scope_class)
)
SELECT tally, ano, uf, municipio, label, count(*) AS blanks,
    max(blanks_in_scope) AS scope_blanks, max(vehicles_in_scope) AS scope_vehicles
FROM scoped
WHERE n IS NULL
GROUP BY tally, ano, uf, municipio, label
