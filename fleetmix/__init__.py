"""Estimate a vehicle fleet by type and fuel from two separate registry datasets, using Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the few helpers that run inside tasks are serialized with
# them, and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
