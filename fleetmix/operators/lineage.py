"""Materialise DataFrames to shared storage, so they are computed once and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from fleetmix.functions.sql import aliased_exprs
from fleetmix.sources.paths import ScratchFolder

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_SLOT_BYTES = 8
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


@dataclass(frozen=True)
class Measured:
    """A materialised DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    bytes: int
    metrics: dict[str, Any]

    def select(self, *columns: str) -> "Measured":
        """Select and optionally rename columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.selectExpr(*columns))


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write `frame` to a scratch Parquet table and return a DataFrame that reads it."""
    spark = frame.sparkSession
    folder = ScratchFolder(spark, "table")
    path = f"{folder.qualified()}/rows"
    with _shuffle_cleanup_enabled(spark):
        frame.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _scratch_folders[materialized_df] = folder
    return materialized_df


def retain_materialized(materialized_df: DataFrame) -> DataFrame:
    """Keep a result of `materialize` after the `scratch_scope` that created it exits."""
    _scratch_folders[materialized_df].outlive_scope()
    return materialized_df


def discard(*materialized_dfs: DataFrame) -> None:
    """Release the storage of `materialize` results that will not be read again."""
    for frame in materialized_dfs:
        _scratch_folders.pop(frame).release()


def materialize_with_metrics(frame: DataFrame, /, **metrics: str) -> Measured:
    """Materialise `frame`, collecting its uncompressed size and `metrics` in the same pass."""
    width_exprs = [f"{_SLOT_BYTES * (len(frame.columns) + 1)}L"] + [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in frame.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    size_metrics = {
        "rows": "count(*)",
        "bytes": f"coalesce(sum({' + '.join(width_exprs)}), 0)",
    }
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, *aliased_exprs(**size_metrics, **metrics))
    )
    observed = dict(observation.get)
    return Measured(
        materialized_df, observed.pop("rows"), observed.pop("bytes"), observed
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
