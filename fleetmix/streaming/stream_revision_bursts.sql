WITH paused AS (
    SELECT *, epoch_us(revised_at) - lag(epoch_us(revised_at)) OVER (
        PARTITION BY uf, municipio ORDER BY revised_at, revision_id
    ) AS pause
    FROM distinct_revisions WHERE uf IS NOT NULL AND municipio IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (
        PARTITION BY uf, municipio ORDER BY revised_at, revision_id
    ) AS burst
    FROM paused
)
SELECT uf, municipio, min(revised_at) AS first_at, max(revised_at) AS last_at,
    count(*) AS revisions, count(*) FILTER (withdrawn) AS withdrawals
FROM numbered
GROUP BY uf, municipio, burst
