WITH filled_fuel AS (
    SELECT * FROM fuel_raw WHERE isfinite(quantidade)
), filled_types AS (
    SELECT * FROM type_raw WHERE isfinite(qtde)
), lenient AS (
    WITH fuel_raw AS (SELECT * FROM filled_fuel), type_raw AS (SELECT * FROM filled_types)
    SELECT * FROM ($assemble_fleet)
)
SELECT l.*, s.qtde AS strict_qtde
FROM lenient l
LEFT JOIN assemble_fleet s
    ON s.ano IS NOT DISTINCT FROM l.ano AND s.uf IS NOT DISTINCT FROM l.uf
    AND s.tipo = l.tipo AND s.combustivel = l.combustivel
