"""Data quality issues in the source tables and their impact on the estimate."""
