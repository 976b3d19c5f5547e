WITH fuel_raw AS (SELECT * FROM merge_fuel_revisions)
SELECT * FROM ($summarize_fuel)
