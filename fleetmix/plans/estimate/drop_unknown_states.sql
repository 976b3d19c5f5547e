SELECT uf, municipio, tipo, qtde, ano FROM marked_type_lines WHERE NOT placeholder
