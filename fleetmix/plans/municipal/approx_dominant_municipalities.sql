SELECT ano, uf, municipio, vehicles, sum(vehicles) OVER (PARTITION BY ano, uf) AS state_vehicles
FROM municipal_fleets
QUALIFY state_vehicles > 0 AND 100 * vehicles >= state_vehicles
