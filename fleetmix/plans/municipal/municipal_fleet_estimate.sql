-- The states' rules, with each municipality numbered and standing in for a state.
WITH areas AS MATERIALIZED (
    SELECT uf, municipio, row_number() OVER (ORDER BY uf, municipio) AS area
    FROM (SELECT DISTINCT uf, municipio FROM marked_type_lines WHERE NOT placeholder)
), summarize_fuel AS (
    SELECT ano, area AS uf, class AS combustivel, sum(quantidade) AS quantidade
    FROM marked_fuel_lines f JOIN areas USING (uf, municipio)
    WHERE ano IS NOT NULL AND class IS NOT NULL
    GROUP BY ano, area, class
    HAVING count(f.quantidade) = count(*)
), apply_correction AS (
    SELECT t.ano, a.area AS uf, t.tipo, CASE WHEN count(t.qtde) = count(*)
        THEN round_even(sum(t.qtde) * max(k.fator_correcao_frota), 0) + 0 END AS qtde
    FROM marked_type_lines t
    JOIN areas a ON a.uf IS NOT DISTINCT FROM t.uf AND a.municipio IS NOT DISTINCT FROM t.municipio
    LEFT JOIN correction_factor k ON k.ano = t.ano
    WHERE t.kept
    GROUP BY t.ano, a.area, t.tipo
)
SELECT f.ano, a.uf, a.municipio, f.tipo, f.combustivel, f.qtde
FROM ($assemble_fleet) f JOIN areas a ON a.area = f.uf
