-- The raw fuel labels that have a class.
SELECT * FROM (VALUES
    ('Álcool', 'ALCOOL'),
    ('Álcool', 'ALCOOL/GAS NATURAL COMBUSTIVEL'),
    ('GNV', 'ALCOOL/GAS NATURAL VEICULAR'),
    ('GNV', 'DIESEL/GAS NATURAL VEICULAR'),
    ('GNV', 'GAS NATURAL VEICULAR'),
    ('GNV', 'GASOLINA/ALCOOL/GAS NATURAL'),
    ('GNV', 'GASOLINA/GAS NATURAL VEICULAR'),
    ('Flex', 'ALCOOL/GASOLINA'),
    ('Diesel', 'DIESEL'),
    ('Diesel', 'DIESEL/GAS NATURAL COMBUSTIVEL'),
    ('Elétrico', 'ELETRICO/FONTE EXTERNA'),
    ('Elétrico', 'ELETRICO/FONTE INTERNA'),
    ('Elétrico', 'GASOLINA/ALCOOL/ELETRICO'),
    ('Elétrico', 'GASOLINA/ELETRICO'),
    ('Gasolina', 'GASOL/GAS NATURAL COMBUSTIVEL'),
    ('Gasolina', 'GASOLINA')
) AS labels(class, label)
