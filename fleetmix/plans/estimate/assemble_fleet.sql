WITH cells AS (
    SELECT c.ano, c.uf, lower(replace(p.tipo, ' ', '')) AS tipo,
        lower(strip_accents(p.combustivel)) AS combustivel,
        c.* EXCLUDE (ano, uf), u.* EXCLUDE (ano, uf), l.* EXCLUDE (ano, uf), s.* EXCLUDE (ano, uf)
    FROM allocate_cars c
    LEFT JOIN allocate_utility u
        ON u.ano IS NOT DISTINCT FROM c.ano AND u.uf IS NOT DISTINCT FROM c.uf
    LEFT JOIN allocate_light_trucks l
        ON l.ano IS NOT DISTINCT FROM c.ano AND l.uf IS NOT DISTINCT FROM c.uf
    LEFT JOIN assign_single_fuel s
        ON s.ano IS NOT DISTINCT FROM c.ano AND s.uf IS NOT DISTINCT FROM c.uf
    JOIN valid_pairs p ON true
)
SELECT ano, uf, tipo, combustivel, CASE tipo
    WHEN 'automovel' THEN CASE combustivel
        WHEN 'flex' THEN automovel_flex WHEN 'gasolina' THEN automovel_gasolina
        WHEN 'alcool' THEN automovel_alcool WHEN 'gnv' THEN automovel_gnv
        ELSE automovel_eletrico END
    WHEN 'utilitario' THEN CASE combustivel
        WHEN 'flex' THEN utilitario_flex WHEN 'gasolina' THEN utilitario_gasolina
        ELSE utilitario_eletrico END
    WHEN 'caminhonete' THEN CASE combustivel
        WHEN 'diesel' THEN caminhonete_diesel WHEN 'gasolina' THEN caminhonete_gasolina
        ELSE caminhonete_eletrico END
    WHEN 'camioneta' THEN CASE combustivel
        WHEN 'diesel' THEN camioneta_diesel WHEN 'gasolina' THEN camioneta_gasolina
        ELSE camioneta_eletrico END
    WHEN 'caminhao' THEN caminhao_diesel
    WHEN 'caminhaotrator' THEN caminhaotrator_diesel
    WHEN 'microonibus' THEN microonibus_diesel
    WHEN 'onibus' THEN onibus_diesel
    WHEN 'motocicleta' THEN motocicleta_gasolina
    WHEN 'motoneta' THEN motoneta_gasolina
    END AS qtde
FROM cells
