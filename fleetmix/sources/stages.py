"""Staging tables: typed, year-partitioned Parquet tables that pass data between jobs."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmix.functions.calendar import is_year
from fleetmix.functions.sql import with_columns, listed, is_in
from fleetmix.sources.paths import resolve_output_folder

DEFAULT_YEAR_PARTITION = -1
MAX_CONCURRENT_YEARS = 32

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# `ano` is free text, so it stays a data column and tables are partitioned by this expression. That
# preserves its exact value and caps the partition count at 10,001. Writers sort by the partition
# column, which is fast for an integer.
YEAR_PARTITION_EXPR = f"IF({is_year('ano')}, int(ano), {DEFAULT_YEAR_PARTITION})"
COLLECT_YEAR_PARTITIONS = f"collect_set({YEAR_PARTITION_EXPR})"


def year_partition_filter(partitions: Collection[int]) -> str:
    """Build a SQL predicate for rows in the given year `partitions`, suitable for pushdown."""
    if DEFAULT_YEAR_PARTITION in partitions:
        return f"{YEAR_PARTITION_EXPR} IN ({listed(map(str, partitions))})"
    return (
        is_in("ano", [f"{year:04}" for year in partitions]) if partitions else "false"
    )


def save_stage(df: DataFrame, output_dir: str, name: str) -> None:
    """Overwrite the staging table `name` with `df`, without a shuffle.

    Tasks write each row directly to its year's file, and sort only beyond `MAX_CONCURRENT_YEARS`.
    """
    writer = with_columns(df, year=YEAR_PARTITION_EXPR).write.option(
        "partitionOverwriteMode", "static"
    )
    output_path = resolve_output_folder(df.sparkSession, output_dir, name)
    with years_at_once(df.sparkSession):
        writer.parquet(output_path, mode="overwrite", partitionBy="year")


def load_stage(
    spark: SparkSession,
    output_dir: str,
    name: str,
    schema: str,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Read a staging table with its declared schema, pruning partitions to `years` if given."""
    df = spark.read.schema(f"{schema}, year int").parquet(f"{output_dir}/{name}")
    if years is not None:
        df = df.filter(col("year").isin(list(years)))
    return df.drop("year")


@contextmanager
def years_at_once(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write `MAX_CONCURRENT_YEARS` year partitions concurrently.

    By default a task keeps one file open, so it must first sort all its rows by year in memory.
    """
    previous_limit = spark.conf.get(_MAX_WRITERS_CONF, None)
    if int(previous_limit or 0) > MAX_CONCURRENT_YEARS:
        yield
        return
    # Add one because Spark falls back to sorting as soon as the open file count reaches the limit.
    spark.conf.set(_MAX_WRITERS_CONF, MAX_CONCURRENT_YEARS + 1)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_MAX_WRITERS_CONF)
        else:
            spark.conf.set(_MAX_WRITERS_CONF, previous_limit)
