-- DuckDB counts edits in bytes, so each character beyond ASCII becomes one that no label has.
WITH unknown AS (
    SELECT combustivel, count(*) AS lines, coalesce(sum(quantidade), 0) AS vehicles
    FROM marked_fuel_lines WHERE combustivel IS NOT NULL AND class IS NULL GROUP BY combustivel
), compared AS (
    SELECT u.*, c.label,
        levenshtein(upper(regexp_replace(combustivel, '[^[:ascii:]]', '?', 'g')), c.label) AS edits
    FROM unknown u JOIN fuel_classes c ON true
)
SELECT combustivel, lines, vehicles, edits::INTEGER AS distance,
    CASE WHEN edits <= 2 THEN label END AS suggestion
FROM compared
QUALIFY row_number() OVER (PARTITION BY combustivel ORDER BY edits, label) = 1
