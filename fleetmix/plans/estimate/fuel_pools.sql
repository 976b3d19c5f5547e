-- A state-year's fuel totals side by side.
SELECT ano, uf,
    max(quantidade) FILTER (combustivel = 'Álcool') AS ethanol,
    max(quantidade) FILTER (combustivel = 'GNV') AS gas,
    max(quantidade) FILTER (combustivel = 'Flex') AS flex,
    max(quantidade) FILTER (combustivel = 'Diesel') AS diesel,
    max(quantidade) FILTER (combustivel = 'Elétrico') AS electric
FROM summarize_fuel
GROUP BY ano, uf
