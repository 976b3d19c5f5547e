SELECT ano, uf, municipio, tipo, qtde
FROM marked_type_lines
WHERE regexp_full_match(ano, '[0-9]{4}') AND uf IS NOT NULL AND NOT placeholder
    AND municipio IS NOT NULL AND kept AND qtde >= 0
