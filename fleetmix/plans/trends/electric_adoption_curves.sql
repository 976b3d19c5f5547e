WITH points AS (
    SELECT *, ln((electric + 0.5) / (vehicles - electric + 0.5)) AS z
    FROM municipal_fleets WHERE vehicles > 0
), lines AS (
    SELECT uf, municipio, count(*)::INTEGER AS years, max(ano) AS last_ano,
        regr_slope(z, year) AS slope,
        regr_intercept(z, year) + regr_slope(z, year) * max(year) AS last_z
    FROM points GROUP BY uf, municipio HAVING count(*) >= 3
)
SELECT uf, municipio, years, last_ano, exp(slope) AS odds_growth,
    1 / (1 + exp(-last_z)) AS fitted_share, 1 / (1 + exp(-last_z - 5 * slope)) AS projected_share
FROM lines
