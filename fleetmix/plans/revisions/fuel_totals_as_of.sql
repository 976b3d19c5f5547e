WITH known AS (
    SELECT m.month AS as_of, s.*
    FROM stated_counts s
    JOIN (SELECT DISTINCT month FROM stated_counts WHERE month != '') m ON s.month <= m.month
    QUALIFY NOT withdrawn AND 1 = row_number() OVER (
        PARTITION BY m.month, ano, uf, municipio, combustivel
        ORDER BY revised_at DESC NULLS LAST, revision_id DESC
    )
)
SELECT as_of, ano, uf, class AS combustivel, sum(quantidade) AS quantidade
FROM known k JOIN fuel_classes c ON c.label = k.combustivel
WHERE ano IS NOT NULL AND uf NOT IN (SELECT uf FROM placeholder_states)
GROUP BY as_of, ano, uf, class
HAVING count(k.quantidade) = count(*)
