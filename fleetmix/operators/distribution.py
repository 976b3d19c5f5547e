"""Distribute a group's total among its rows. Supports arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, aliased_exprs, listed, window_clause
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize_with_metrics
from fleetmix.operators.ordered import ordered_scan

_REMAINDER_BINS = 32


def apportion(df: DataFrame, keys: Sequence[str], tie_break: str) -> DataFrame:
    """Apportion whole units by the largest remainder method, adding a `received` column.

    Requires three bigint columns: the row's `weight`, and its group's `amount` and
    `total_weight`. Remainders are compared exactly; ties go to the smaller `tie_break`.

    A histogram of each group's remainders finds the cutoff bin where the leftover units run out.
    Only the rows in that bin are shuffled and ranked. `df` is scanned several times, so it should
    be cheap to recompute.
    """

    def exact_division_expr(operator: str) -> str:
        bigint_expr = f"try_multiply(amount, weight) {operator} total_weight"
        decimal_expr = f"CAST(amount AS DECIMAL(19)) * CAST(weight AS DECIMAL(19)) {operator} total_weight"
        return f"coalesce({bigint_expr}, bigint({decimal_expr}))"

    quotas = with_columns(
        df,
        _floor=exact_division_expr("DIV"),
        _shortfall=f"total_weight - {exact_division_expr('%')}",
        _bin=f"int(_shortfall / total_weight * {_REMAINDER_BINS})",
    )
    bins = quotas.groupBy(*keys, "_bin").agg(
        *aliased_exprs(size="count(*)", floors="sum(_floor)", amount="max(amount)")
    )
    leftover_expr = f"amount - sum(floors) {window_clause(keys)} - (sum(size) {window_clause(keys, ['_bin'])} - size)"
    cutoff_bins = materialize_with_metrics(
        with_columns(bins, _spare=leftover_expr).filter(
            "_spare >= 0 AND _spare < size"
        ),
        largest="max(size)",
    )
    with_cutoff = lookup_join(
        quotas, cutoff_bins.select(*keys, "_bin AS _last_bin", "_spare"), keys
    )

    outside_cutoff_bin = with_cutoff.filter("_bin != _last_bin")
    in_cutoff_bin = ordered_scan(
        with_cutoff.filter("_bin = _last_bin"),
        keys,
        ["_shortfall", tie_break],
        sums={"_turn": "1"},
        largest_group=cutoff_bins.metrics["largest"],
    )
    return outside_cutoff_bin.selectExpr(
        *df.columns, "_floor + int(_bin < _last_bin) AS received"
    ).union(
        in_cutoff_bin.selectExpr(*df.columns, "_floor + int(_turn_so_far <= _spare)")
    )


def redistribute_excess(
    df: DataFrame, keys: Sequence[str], claim_col: str, cap_col: str
) -> DataFrame:
    """Cap positive claims and redistribute the excess pro rata, adding an `allocated` column.

    Each row gets `min(cap, m * claim)`, with one multiplier m per group. Assuming that only the k
    rows with the lowest claim-to-cap ratio stay below their caps gives a candidate for m. No
    candidate exceeds m and the correct k attains it, so m is the maximum candidate and no iteration
    is needed.
    """
    materialized = materialize_with_metrics(df)
    df = materialized.frame
    running_totals = ordered_scan(
        df.select(
            *keys,
            claim_col,
            cap_col,
            *aliased_exprs(fullness=f"{claim_col} / {cap_col}"),
        ),
        keys,
        ["fullness"],
        sums={"claims": claim_col, "caps": cap_col},
        largest_group=materialized.rows,
    )
    candidate_expr = "(claims_total - (caps_total - caps_so_far)) / claims_so_far"
    multipliers = running_totals.groupBy(*keys).agg(
        *aliased_exprs(
            _multiplier=f"IF(bool_or({claim_col} > {cap_col}), greatest(max({candidate_expr}), 1D), 1D)"
        )
    )
    allocated_expr = f"least({cap_col}, _multiplier * {claim_col})"
    return lookup_join(df, multipliers, keys).select(
        *df.columns, *aliased_exprs(allocated=allocated_expr)
    )


def sample_proportional_to_size(
    df: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    size_col: str,
    num_draws: int,
    seed: int,
) -> DataFrame:
    """Add `expected_draws` and `draws` by systematic probability-proportional-to-size sampling.

    Sizes must be positive. Each group's units are ordered by a seeded hash and selected at fixed
    intervals of cumulative size from a seeded offset, so each unit gets its expected number of
    draws, rounded down or up.
    """
    with_sort_key = with_columns(
        df, _lot=f"xxhash64({seed}L, {listed(keys)}, {unit_col})"
    )
    running_totals = ordered_scan(
        with_sort_key, keys, ["_lot", unit_col], sums={"_size": size_col}
    )
    offset_expr = f"(pmod(xxhash64({seed}L, {listed(keys)}), {2**31}) + 0.5D) / {2**31}"

    def draws_up_to(cumulative_size: str) -> str:
        return f"floor({num_draws} * ({cumulative_size}) / _size_total + {offset_expr})"

    return running_totals.select(
        *df.columns,
        *aliased_exprs(
            expected_draws=f"{num_draws} * {size_col} / _size_total",
            draws=f"int({draws_up_to('_size_so_far')} - {draws_up_to(f'_size_so_far - {size_col}')})",
        ),
    )
