WITH type_raw AS (SELECT * FROM reissued_type_lines)
SELECT f.*, e.ano IS NOT NULL AS refreshed
FROM ($assemble_fleet) f
LEFT JOIN (SELECT DISTINCT ano FROM type_editions) e ON e.ano = f.ano
