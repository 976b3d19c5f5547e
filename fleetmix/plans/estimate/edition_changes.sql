WITH lines AS (
    SELECT ano, uf, municipio, tipo, qtde, true AS was FROM type_raw
    UNION ALL
    SELECT ano, uf, municipio, tipo, qtde, false FROM reissued_type_lines
), totals AS (
    SELECT ano, uf, municipio, tipo, was,
        CASE WHEN count(*) FILTER (isfinite(qtde)) = count(*) THEN sum(qtde) END AS total
    FROM lines JOIN (SELECT DISTINCT ano, uf FROM type_editions) USING (ano, uf)
    WHERE tipo IN (SELECT tipo FROM valid_pairs) AND uf NOT IN (SELECT uf FROM placeholder_states)
    GROUP BY ano, uf, municipio, tipo, was
)
SELECT ano, uf, municipio, tipo,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(was) THEN 'dropped' ELSE 'added' END
        AS outcome,
    max(total) FILTER (was) AS qtde_before, max(total) FILTER (NOT was) AS qtde_after
FROM totals
GROUP BY ano, uf, municipio, tipo
HAVING count(*) = 1 OR qtde_before IS DISTINCT FROM qtde_after
