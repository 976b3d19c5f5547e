-- The type tally with each reissued state-year replaced by its latest edition.
WITH latest AS (
    SELECT ano, uf, max(issued_at) AS issued_at FROM type_editions GROUP BY ano, uf
)
SELECT uf, municipio, tipo, qtde, ano FROM type_editions JOIN latest USING (ano, uf, issued_at)
UNION ALL
SELECT uf, municipio, tipo, qtde, ano FROM type_raw t
WHERE NOT EXISTS (SELECT 1 FROM latest e WHERE e.ano = t.ano AND e.uf = t.uf)
