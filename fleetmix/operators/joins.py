"""Null-safe equi-joins, with handling for heavily skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from fleetmix.functions.sql import listed
from fleetmix.operators.key_filter import split_by_bloom_filter
from fleetmix.operators.lineage import Measured, materialize, materialize_with_metrics
from fleetmix.operators.partitioning import get_shuffle_partitions

MAX_HOT_KEYS = 10_000

_FALSE_CONDITION = "false"
_HOT_KEY_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_SAMPLE_COUNT = 10
_HASH_BYTES_PER_TASK = 64 * 2**20

# Spark compares its broadcast threshold with compressed file sizes. Here tables are measured by
# in-memory row size, which for vehicle count data is larger by more than this factor.
_COMPRESSION_RATIO = 6


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti join on same-named keys, treating nulls as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined_df.drop(*right_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "left",
    *,
    sparse: bool = False,
) -> DataFrame:
    """Null-safe join a large, possibly skewed `df` to a `lookup` table with a few rows per key.

    The lookup table is measured first. If it fits the session's broadcast threshold, it is
    broadcast and `df` is not shuffled. Otherwise this falls back to `shuffle_lookup_join`.

    Set `sparse` when most rows have no match. Unless the lookup table is small even uncompressed,
    only a Bloom filter of its keys is then broadcast, and only rows that pass it are shuffled.
    """
    measured = (
        lookup if isinstance(lookup, Measured) else materialize_with_metrics(lookup)
    )
    threshold = _get_broadcast_threshold(df.sparkSession)
    if sparse and measured.bytes > threshold:
        candidates_df, unmatched_df = split_by_bloom_filter(df, measured, keys)
        joined_df = shuffle_lookup_join(materialize(candidates_df), measured, keys, how)
        if how in ("inner", "semi"):
            return joined_df
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    if measured.bytes <= _COMPRESSION_RATIO * threshold:
        return null_safe_join(df, broadcast(measured.frame), keys, how)
    return shuffle_lookup_join(df, measured, keys, how)


def fits_broadcast(lookup: Measured) -> bool:
    """Return whether a non-sparse `lookup_join` would broadcast `lookup` and avoid a shuffle."""
    return lookup.bytes <= _COMPRESSION_RATIO * _get_broadcast_threshold(
        lookup.frame.sparkSession
    )


def shuffle_lookup_join(
    df: DataFrame, lookup: DataFrame | Measured, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a skew-aware shuffle join against a `lookup` table that grows with the data.

    Both sides are shuffled, except for rows with a hot key, whose few matches are broadcast
    instead. This reads `df` up to three times, so it should come directly from a scan or be
    materialised.
    """
    spark = df.sparkSession
    measured = (
        lookup if isinstance(lookup, Measured) else materialize_with_metrics(lookup)
    )
    fits_hash_join = (
        measured.bytes <= get_shuffle_partitions(spark) * _HASH_BYTES_PER_TASK
    )
    hinted_df = measured.frame.hint("shuffle_hash" if fits_hash_join else "merge")
    is_hot = has_hot_key(df, keys)
    if is_hot == _FALSE_CONDITION:
        return null_safe_join(df, hinted_df, keys, how)
    hot_joined_df = null_safe_join(
        df.filter(is_hot), broadcast(measured.frame.filter(is_hot)), keys, how
    )
    return hot_joined_df.union(
        null_safe_join(df.filter(f"NOT {is_hot}"), hinted_df, keys, how)
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL predicate, never null, matching keys too frequent in `df` for one task."""
    key_hash = f"xxhash64({listed(keys)})"
    hot_hashes = _find_hot_keys(df, key_hash)
    return (
        f"{key_hash} IN ({listed(f'{value}L' for value in hot_hashes)})"
        if hot_hashes
        else _FALSE_CONDITION
    )


def _find_hot_keys(df: DataFrame, key_expr: str) -> list[int]:
    """Return up to `MAX_HOT_KEYS` keys whose sampled count exceeds half an average partition."""
    max_keys = min(2 * get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)
    sample_df = df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).selectExpr(
        f"{key_expr} AS value"
    )
    key_counts = dict(
        sample_df.rollup("value").count().orderBy(desc("count")).take(max_keys + 1)
    )
    threshold = max(key_counts.pop(None, 0) / max_keys, _MIN_HOT_KEY_SAMPLE_COUNT)
    return [value for value, count in key_counts.items() if count > threshold]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
