"""Ingest folders of yearly workbooks into typed staging tables and CSV."""
