-- DuckDB counts edits in bytes, so each character beyond ASCII becomes one that no type has.
WITH unknown AS (
    SELECT tipo, count(*) AS lines, coalesce(sum(qtde), 0) AS vehicles
    FROM marked_type_lines WHERE tipo IS NOT NULL AND NOT kept GROUP BY tipo
), compared AS (
    SELECT u.*, p.tipo AS label,
        levenshtein(upper(regexp_replace(u.tipo, '[^[:ascii:]]', '?', 'g')), p.tipo) AS edits
    FROM unknown u JOIN valid_pairs p ON true
)
SELECT tipo, lines, vehicles, edits::INTEGER AS distance,
    CASE WHEN edits <= 2 THEN label END AS suggestion
FROM compared
QUALIFY row_number() OVER (PARTITION BY tipo ORDER BY edits, label) = 1
