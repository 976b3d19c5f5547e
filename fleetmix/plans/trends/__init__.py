"""Year-over-year trends in municipal fleets."""
