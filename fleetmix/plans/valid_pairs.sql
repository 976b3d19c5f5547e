-- Each kept vehicle type with the fuel classes that it can run on.
SELECT * FROM (VALUES
    ('AUTOMOVEL', 'GNV'), ('AUTOMOVEL', 'Flex'), ('AUTOMOVEL', 'Álcool'),
    ('AUTOMOVEL', 'Gasolina'), ('AUTOMOVEL', 'Elétrico'),
    ('UTILITARIO', 'Flex'), ('UTILITARIO', 'Gasolina'), ('UTILITARIO', 'Elétrico'),
    ('CAMINHONETE', 'Gasolina'), ('CAMINHONETE', 'Diesel'), ('CAMINHONETE', 'Elétrico'),
    ('CAMIONETA', 'Gasolina'), ('CAMIONETA', 'Diesel'), ('CAMIONETA', 'Elétrico'),
    ('CAMINHAO', 'Diesel'), ('CAMINHAO TRATOR', 'Diesel'),
    ('MICROONIBUS', 'Diesel'), ('ONIBUS', 'Diesel'),
    ('MOTOCICLETA', 'Gasolina'), ('MOTONETA', 'Gasolina')
) AS pairs(tipo, combustivel)
