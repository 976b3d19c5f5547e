WITH fuel AS (
    SELECT ano, sum(quantidade) AS qtde_comb FROM summarize_fuel GROUP BY ano
), types AS (
    SELECT ano, CASE WHEN count(qtde) = count(*) THEN sum(qtde) END AS qtde_tipo
    FROM summarize_types GROUP BY ano
)
SELECT ano, qtde_comb, qtde_tipo, qtde_comb / nullif(qtde_tipo, 0) AS fator_correcao_frota
FROM fuel LEFT JOIN types USING (ano)
