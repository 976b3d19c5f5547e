"""Partitioning helpers for data whose byte size is a poor predictor of processing cost."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_SCAN_TASK = 2**20

_MIN_PARTITION_NUM_CONF = "spark.sql.files.minPartitionNum"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit count, so AQE does not coalesce small partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


@contextmanager
def scanning_by_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Have the block's jobs read a table of so many `rows` about `ROWS_PER_SCAN_TASK` to a task.

    Spark divides files by their compressed size, and a tally line is some fifty times as large in
    memory. A task that sorts such a share for a shuffle spills it, and so writes it twice.
    A Parquet row group is never divided.
    """
    previous_conf = {
        key: spark.conf.get(key, None)
        for key in (_MIN_PARTITION_NUM_CONF, _OPEN_COST_CONF)
    }
    default_partitions = int(
        previous_conf[_MIN_PARTITION_NUM_CONF] or spark.sparkContext.defaultParallelism
    )
    spark.conf.set(
        _MIN_PARTITION_NUM_CONF, max(rows // ROWS_PER_SCAN_TASK + 1, default_partitions)
    )
    # The open cost is a lower bound on split size, and its default can hold millions of rows.
    spark.conf.set(_OPEN_COST_CONF, "1k")
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
