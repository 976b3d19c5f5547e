WITH tallied AS (
    SELECT t.tipo, f.combustivel, count(*) AS state_years
    FROM summarize_types t JOIN summarize_fuel f USING (ano, uf)
    GROUP BY t.tipo, f.combustivel
)
SELECT tipo, combustivel,
    lower(replace(tipo, ' ', '') || '_' || strip_accents(combustivel)) AS cell,
    coalesce(state_years, 0) AS state_years
FROM valid_pairs LEFT JOIN tallied USING (tipo, combustivel)
