WITH judged AS (
    SELECT revision_id, ano, uf, municipio, combustivel, published, quantidade, CASE
        WHEN withdrawn THEN 'withdrawn' WHEN quantidade IS NULL THEN 'blank'
        WHEN quantidade > 2 * published THEN 'rise' WHEN quantidade < published / 2 THEN 'fall'
        END AS reason
    FROM distinct_revisions WHERE published > 0
)
SELECT * FROM judged WHERE reason IS NOT NULL
