"""Entity resolution for municipality names with inconsistent spellings."""
