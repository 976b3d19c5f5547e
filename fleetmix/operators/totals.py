"""Aggregation over high-cardinality keys, with nearly as many groups as rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.operators.partitioning import get_shuffle_partitions
from fleetmix.sources.stored import hash_partition_expr, compute_partition_count

PARTS_PER_TASK = 2


def aggregate_by_partition(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Mapping[str, str],
    *,
    together: Sequence[str],
    size: int,
    hot: str,
) -> DataFrame:
    """Aggregate about `size` rows by `keys`, processing each hash partition in a single task.

    Partitions come from `hash_partition_expr(together, size)`, where `together` is a subset of
    `keys`. With so many keys, map-side aggregation saves little and holds a whole input split in
    memory, so rows are shuffled unaggregated, to a number of tasks that scales with `size`. Only
    rows matching the `hot` predicate are pre-aggregated, so each of `agg_exprs` must be named after
    its input column and support re-aggregating its own results.
    """

    def aggregate(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        return input_df.groupBy(*extra_keys, *keys).agg(*aliased_exprs(**agg_exprs))

    preaggregated_df = (
        df.filter(f"NOT ({hot})")
        .select(*keys, *agg_exprs)
        .union(aggregate(df.filter(hot)))
    )
    num_partitions = compute_partition_count(size)
    num_tasks = min(
        num_partitions,
        max(num_partitions // PARTS_PER_TASK, get_shuffle_partitions(df.sparkSession)),
    )
    partitioned_df = with_columns(
        preaggregated_df, _part=hash_partition_expr(together, size)
    ).repartitionById(num_tasks, "_part")
    return aggregate(partitioned_df, "_part").drop("_part")
