WITH fuel AS (
    SELECT ano, uf, list(combustivel) AS found FROM summarize_fuel GROUP BY ano, uf
), types AS (
    SELECT ano, uf, list(CASE WHEN qtde IS NULL THEN '' ELSE tipo END) AS found
    FROM summarize_types GROUP BY ano, uf
), expected AS (
    SELECT list_sort(list(DISTINCT combustivel)) AS classes, list_sort(list(DISTINCT tipo)) AS kinds
    FROM valid_pairs
)
SELECT coalesce(f.ano, t.ano) AS ano, coalesce(f.uf, t.uf) AS uf,
    CASE WHEN f.found IS NULL THEN 'type_only' WHEN t.found IS NULL THEN 'fuel_only' ELSE 'both' END
        AS presence,
    [x FOR x IN classes IF NOT coalesce(list_contains(f.found, x), false)] AS missing_classes,
    [x FOR x IN kinds IF NOT coalesce(list_contains(t.found, x), false)] AS missing_types
FROM fuel f
FULL JOIN types t ON t.ano = f.ano AND t.uf = f.uf
JOIN expected ON true
