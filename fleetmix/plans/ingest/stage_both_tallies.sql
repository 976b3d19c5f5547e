SELECT 'fuel' AS tally, nullif(ano, '') AS ano, uf, municipio, combustivel, quantidade,
    NULL::VARCHAR AS tipo, NULL::DOUBLE AS qtde
FROM marked_fuel_lines
UNION ALL
SELECT 'type', nullif(ano, ''), uf, municipio, NULL, NULL, tipo, qtde FROM marked_type_lines
