"""Batch jobs and reports.

Each is implemented as a DataFrame transformation, plus a named query that takes
`(spark, data_dir)` and applies the transformation to the tables in that directory.
"""
