"""Scalar and aggregate expression builders.

Each takes column names or Spark SQL expression strings and returns an expression string. The plans
here are wide, with a formula for each of twenty cells, and a SQL string reaches the JVM in one
call, whereas a `Column` tree needs several calls per node.
"""
