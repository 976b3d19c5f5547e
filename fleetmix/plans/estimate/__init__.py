"""Fleet estimate by vehicle type and fuel: model, intermediate tables, variants and jobs."""
