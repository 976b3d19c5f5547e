SELECT ano, uf,
    max(qtde) FILTER (tipo = 'CAMINHAO') AS caminhao_diesel,
    max(qtde) FILTER (tipo = 'CAMINHAO TRATOR') AS caminhaotrator_diesel,
    max(qtde) FILTER (tipo = 'MICROONIBUS') AS microonibus_diesel,
    max(qtde) FILTER (tipo = 'ONIBUS') AS onibus_diesel,
    max(qtde) FILTER (tipo = 'MOTOCICLETA') AS motocicleta_gasolina,
    max(qtde) FILTER (tipo = 'MOTONETA') AS motoneta_gasolina
FROM apply_correction
WHERE tipo NOT IN ('AUTOMOVEL', 'UTILITARIO', 'CAMINHONETE', 'CAMIONETA')
GROUP BY ano, uf
