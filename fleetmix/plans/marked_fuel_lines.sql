-- Every fuel line, with a blank count as null, its class, and whether its state is a placeholder.
SELECT f.ano, f.uf, f.municipio, f.combustivel, c.class,
    CASE WHEN isfinite(f.quantidade) THEN f.quantidade END AS quantidade,
    p.uf IS NOT NULL AS placeholder
FROM fuel_raw f
LEFT JOIN fuel_classes c ON c.label = f.combustivel
LEFT JOIN placeholder_states p ON p.uf = f.uf
