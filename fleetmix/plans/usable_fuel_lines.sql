SELECT ano, uf, municipio, class AS combustivel, quantidade
FROM marked_fuel_lines
WHERE regexp_full_match(ano, '[0-9]{4}') AND uf IS NOT NULL AND NOT placeholder
    AND municipio IS NOT NULL AND class IS NOT NULL AND quantidade >= 0
