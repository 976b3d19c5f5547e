WITH ranked AS (
    SELECT ano, combustivel, quantidade,
        count(*) OVER class AS n, sum(quantidade) OVER class AS total,
        row_number() OVER rising AS place, sum(quantidade) OVER rising AS up_to_here
    FROM municipal_class_totals
    WHERE quantidade > 0
    WINDOW class AS (PARTITION BY ano, combustivel),
        rising AS (PARTITION BY ano, combustivel ORDER BY quantidade, uf, municipio)
)
SELECT ano, combustivel, count(*) AS municipalities, sum(quantidade) AS vehicles,
    median(quantidade) AS median,
    sum((2 * place - n - 1) * quantidade) / (count(*) * sum(quantidade)) AS gini,
    count(*) FILTER (up_to_here > total / 2) AS holding_half
FROM ranked
GROUP BY ano, combustivel
