WITH fuel AS (
    SELECT ano, uf, sum(quantidade) AS total FROM summarize_fuel GROUP BY ano, uf
), types AS (
    SELECT ano, uf, sum(qtde) AS total FROM summarize_types t
    GROUP BY ano, uf HAVING count(t.qtde) = count(*)
)
SELECT ano, uf, fuel.total / nullif(types.total, 0) AS state_factor
FROM fuel JOIN types USING (ano, uf)
