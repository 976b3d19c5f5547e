-- Municipalities fill up in the order of cap / claim. The first that doesn't sets the multiplier.
WITH claims AS (
    SELECT ano, uf, municipio, max(f.quantidade) AS claim, sum(t.qtde) AS cap
    FROM municipal_class_totals f JOIN municipal_type_totals t USING (ano, uf, municipio)
    WHERE f.combustivel = 'Flex' AND f.quantidade > 0 AND t.tipo IN ('AUTOMOVEL', 'UTILITARIO')
    GROUP BY ano, uf, municipio
    HAVING sum(t.qtde) > 0
), trials AS (
    SELECT *, (sum(claim) OVER state - coalesce(sum(cap) OVER fuller, 0))
        / (sum(claim) OVER state - coalesce(sum(claim) OVER fuller, 0)) AS multiplier
    FROM claims
    WINDOW state AS (PARTITION BY ano, uf), fuller AS (
        PARTITION BY ano, uf ORDER BY cap / claim, municipio
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), settled AS (
    SELECT ano, uf, arg_min(multiplier, cap / claim) AS multiplier
    FROM trials t WHERE t.multiplier <= cap / claim GROUP BY ano, uf
)
SELECT c.*, least(c.cap, coalesce(s.multiplier * c.claim, c.cap)) AS allocated
FROM claims c LEFT JOIN settled s ON s.ano = c.ano AND s.uf = c.uf
