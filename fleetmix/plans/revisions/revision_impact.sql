WITH revised AS (
    WITH fuel_raw AS (SELECT * FROM merge_fuel_revisions)
    SELECT * FROM ($assemble_fleet)
)
SELECT b.ano, b.uf, b.tipo, b.combustivel, b.qtde AS qtde_before, a.qtde AS qtde_after,
    a.qtde - b.qtde AS change
FROM assemble_fleet b
JOIN revised a
    ON a.ano IS NOT DISTINCT FROM b.ano AND a.uf IS NOT DISTINCT FROM b.uf
    AND a.tipo = b.tipo AND a.combustivel = b.combustivel
WHERE a.qtde IS DISTINCT FROM b.qtde
