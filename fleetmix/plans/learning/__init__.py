"""Statistical models fitted to the fuel and type data across municipalities and years."""
