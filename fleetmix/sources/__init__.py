"""Readers and writers for source tables, workbook folders, CSV, staged data and stored tables."""
