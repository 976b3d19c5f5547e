SELECT ano, uf,
    row_number() OVER (
        PARTITION BY ano, uf ORDER BY electric / vehicles DESC, electric DESC, municipio
    )::INTEGER AS position,
    municipio, electric, vehicles, electric / vehicles AS share
FROM municipal_fleets
WHERE electric > 0
QUALIFY position <= 10
