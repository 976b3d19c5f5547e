WITH deducted AS (
    SELECT c.ano, c.uf, c.tipo, c.qtde,
        CASE WHEN s.prop_eletrico IS NULL THEN c.qtde
            ELSE round_even(c.qtde - s.prop_eletrico * coalesce(p.electric, 0), 0) + 0
        END AS quantidade
    FROM apply_correction c
    LEFT JOIN electric_shares s
        ON s.ano IS NOT DISTINCT FROM c.ano AND s.uf IS NOT DISTINCT FROM c.uf AND s.tipo = c.tipo
    LEFT JOIN fuel_pools p ON p.ano = c.ano AND p.uf = c.uf
)
SELECT ano, uf, tipo, quantidade, qtde - quantidade AS eletrico FROM deducted
