"""Municipality-level tables, estimates and summaries, whose size scales with the input data."""
