"""Ordered window operations for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetmix.functions.sql import with_columns, aliased_exprs, listed, window_clause
from fleetmix.operators.joins import null_safe_join
from fleetmix.operators.lineage import materialize

ROWS_PER_WINDOW = 100_000

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# For each direction: the offset window function, and the aggregate that picks the nearest value
# from a slice in that direction.
_FUNCTIONS_BY_DIRECTION = {"before": ("lag", "max_by"), "after": ("lead", "min_by")}


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `position`.

    Spark also applies the limit before the shuffle, so each task sends at most `k` rows per group.
    """
    return with_columns(
        df, position=f"row_number() {window_clause(keys, order_by)}"
    ).filter(f"position <= {k}")


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    nearest: Mapping[str, str] | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Compute window results over `keys`, sorted by the `order_by` columns, for any group size.

    Each name and expression in `sums` adds `<name>_so_far`, the running sum including the current
    row, and `<name>_total`, the group total. Each entry in `nearest` adds `<name>_before` and
    `<name>_after`, the previous and next non-null values.

    Rows are range-partitioned into evenly sized slices. Windows run within each slice, and groups
    that span several slices are corrected using per-slice aggregates. Slicing is skipped if the
    caller passes a `largest_group` row count small enough for one task.
    """
    sums, nearest = sums or {}, nearest or {}
    if largest_group is not None and largest_group <= ROWS_PER_WINDOW:
        return with_columns(df, **_build_window_exprs(keys, order_by, sums, nearest))

    partitioned_df = df.repartitionByRange(*keys, *order_by)
    sliced_df = materialize(with_columns(partitioned_df, _slice="spark_partition_id()"))
    slice_keys = [*keys, "_slice"]
    exprs = _build_window_exprs(slice_keys, order_by, sums, nearest)
    for name in sums:
        exprs[f"{name}_so_far"] += f" + coalesce(_{name}_earlier, 0)"
        exprs[f"{name}_total"] = f"coalesce(_{name}_total, {exprs[f'{name}_total']})"
    for column in (
        f"{name}_{direction}"
        for name in nearest
        for direction in _FUNCTIONS_BY_DIRECTION
    ):
        exprs[column] = f"coalesce({exprs[column]}, _{column})"
    # Only a slice's first and last group can span slices, so this has at most two rows per slice.
    carryover_df = broadcast(
        _compute_slice_carryover(sliced_df, keys, order_by, sums, nearest)
    )
    return null_safe_join(sliced_df, carryover_df, slice_keys).select(
        *df.columns, *aliased_exprs(**exprs)
    )


def _build_window_exprs(
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str],
    nearest: Mapping[str, str],
) -> dict[str, str]:
    exprs = {}
    for name, expr in sums.items():
        exprs[f"{name}_so_far"] = (
            f"sum({expr}) {window_clause(keys, order_by, _CUMULATIVE_FRAME)}"
        )
        exprs[f"{name}_total"] = f"sum({expr}) {window_clause(keys)}"
    for name, expr in nearest.items():
        for direction, (offset_fn, _) in _FUNCTIONS_BY_DIRECTION.items():
            exprs[f"{name}_{direction}"] = (
                f"{offset_fn}({expr}) IGNORE NULLS {window_clause(keys, order_by)}"
            )
    return exprs


def _compute_slice_carryover(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str],
    nearest: Mapping[str, str],
) -> DataFrame:
    """For each slice of a multi-slice group, compute the values carried over from the others."""
    agg_exprs = {}
    carryover_exprs = {"_slices": f"count(*) {window_clause(keys)}"}
    for name, expr in sums.items():
        agg_exprs[name] = f"sum({expr})"
        carryover_exprs[f"_{name}_earlier"] = (
            f"sum({name}) {window_clause(keys, ['_slice'], _PRECEDING_FRAME)}"
        )
        carryover_exprs[f"_{name}_total"] = f"sum({name}) {window_clause(keys)}"
    for name, expr in nearest.items():
        not_null_filter = f"FILTER (WHERE {expr} IS NOT NULL)"
        for direction, (offset_fn, agg_fn) in _FUNCTIONS_BY_DIRECTION.items():
            column = f"{name}_{direction}"
            agg_exprs[column] = (
                f"{agg_fn}({expr}, struct({listed(order_by)})) {not_null_filter}"
            )
            carryover_exprs[f"_{column}"] = (
                f"{offset_fn}({column}) IGNORE NULLS {window_clause(keys, ['_slice'])}"
            )
    summary_df = sliced_df.groupBy(*keys, "_slice").agg(*aliased_exprs(**agg_exprs))
    return summary_df.select(*keys, "_slice", *aliased_exprs(**carryover_exprs)).filter(
        "_slices > 1"
    )
