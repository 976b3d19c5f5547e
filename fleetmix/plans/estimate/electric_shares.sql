WITH light AS (
    SELECT *, CASE WHEN count(qtde) OVER state = count(*) OVER state
        THEN sum(qtde) OVER state END AS soma_auto
    FROM apply_correction
    WHERE tipo IN ('AUTOMOVEL', 'UTILITARIO', 'CAMINHONETE', 'CAMIONETA')
    WINDOW state AS (PARTITION BY ano, uf)
)
SELECT ano, uf, tipo, soma_auto, qtde / nullif(soma_auto, 0) AS prop_eletrico FROM light
