WITH fates AS (
    SELECT 'fuel' AS tally, ano, quantidade AS n, CASE
        WHEN placeholder THEN 'placeholder_state'
        WHEN ano IS NULL OR uf IS NULL THEN 'missing_key'
        WHEN class IS NULL THEN 'other_label'
        WHEN quantidade IS NULL THEN 'blank_count'
        WHEN bool_or(quantidade IS NULL) OVER (PARTITION BY ano, uf, class) THEN 'voided'
        ELSE 'used' END AS fate
    FROM marked_fuel_lines
    UNION ALL
    SELECT 'type', ano, qtde, CASE
        WHEN placeholder THEN 'placeholder_state'
        WHEN NOT kept THEN 'other_label'
        WHEN qtde IS NULL THEN 'blank_count'
        WHEN bool_or(qtde IS NULL) OVER (PARTITION BY ano, uf, tipo) THEN 'voided'
        ELSE 'used' END
    FROM marked_type_lines
)
SELECT tally, ano, fate, count(*) AS lines, coalesce(sum(n), 0) AS vehicles
FROM fates
GROUP BY tally, ano, fate
