-- What the registry writes for an unknown state, decoded rightly and wrongly.
SELECT * FROM (VALUES
    ('Não Identificado'), ('Não se Aplica'), ('Sem Informação'),
    ('NÃ£o Identificado'), ('NÃ£o se Aplica'), ('Sem InformaÃ§Ã£o')
) AS states(uf)
