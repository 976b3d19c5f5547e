WITH ratios AS (
    SELECT ano, uf, municipio,
        nullif(fuel_total, 0) / nullif(type_total, 0) AS own,
        nullif(sum(fuel_total) OVER state, 0) / nullif(sum(type_total) OVER state, 0) AS of_state,
        nullif(sum(fuel_total) OVER nation, 0) / nullif(sum(type_total) OVER nation, 0) AS of_nation
    FROM municipal_tally_gap
    WINDOW state AS (PARTITION BY ano, uf), nation AS (PARTITION BY ano)
)
SELECT ano, uf, municipio, tipo, qtde,
    CASE WHEN own IS NOT NULL THEN 'municipality' WHEN of_state IS NOT NULL THEN 'state'
        WHEN of_nation IS NOT NULL THEN 'nation' END AS basis,
    coalesce(own, of_state, of_nation) AS factor,
    round_even(qtde * coalesce(own, of_state, of_nation), 0) + 0 AS scaled
FROM usable_type_lines JOIN ratios USING (ano, uf, municipio)
