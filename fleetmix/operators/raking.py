"""Iterative proportional fitting (raking): alternately scale rows and columns to target totals."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from fleetmix.functions.counts import strict_row_sum, or_zero
from fleetmix.functions.sql import with_columns, aliased_exprs, window_clause
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize

ROWS_PER_WINDOW = 20_000


def rake_each_row(
    df: DataFrame, cell_margins: Mapping[str, tuple[str, str]], num_iterations: int
) -> DataFrame:
    """Fit a small contingency table within each row and append its cells as columns.

    `cell_margins` maps each new column to its two margin columns. Cells start at 1, or are null
    unless both margins are positive. Each iteration fits the first margins, then the second.
    """
    margin_cols = sorted({margin for pair in cell_margins.values() for margin in pair})
    margin_indices = [
        [margin_cols.index(pair[axis]) for pair in cell_margins.values()]
        for axis in (0, 1)
    ]
    cell_cols = list(cell_margins)

    @arrow_udf(", ".join(f"{name} double" for name in cell_cols))
    def fit(*columns: pa.Array) -> pa.Array:
        totals = np.array([column.to_numpy() for column in columns])
        is_valid = (totals[margin_indices[0]] > 0) & (totals[margin_indices[1]] > 0)
        table = is_valid.astype(float)
        for _ in range(num_iterations):
            for indices in margin_indices:
                sums = np.equal.outer(indices, indices) @ table
                table = table / np.where(sums > 0, sums, 1) * totals[indices]
        fitted = [
            pa.array(values, mask=~valid_mask)
            for values, valid_mask in zip(table, is_valid)
        ]
        return pa.StructArray.from_arrays(fitted, cell_cols)

    table = fit(*(expr(or_zero(margin)) for margin in margin_cols))
    return df.withColumn("_table", table).select(*df.columns, "_table.*")


def rake_across_rows(
    df: DataFrame,
    keys: Sequence[str],
    row_target: str,
    column_targets: Mapping[str, str],
    num_iterations: int,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Fit one contingency table per group, where each cell holds a positive seed value or null.

    `column_targets` maps each cell column to the column holding its target, repeated on every row
    of the group. Each iteration scales every row to `row_target`, then every column to its target.

    A cell is always its seed value times a row factor and a column factor, and the row factor is
    derived from the column factors, so an iteration only updates one factor per group and column.
    If no group exceeds `rows_per_window`, all iterations run as windows over a single shuffle.
    Otherwise each uses partial aggregation, so no group is ever collected in one task.
    """
    seed_df = materialize(df)
    all_groups_small = (
        seed_df.groupBy(*keys).count().filter(f"count > {rows_per_window}").isEmpty()
    )
    factor_cols = {cell: f"_{cell}_factor" for cell in column_targets}
    row_sum = strict_row_sum(
        or_zero(f"{cell} * {factor}") for cell, factor in factor_cols.items()
    )

    def build_factor_exprs(window: str = "") -> dict[str, str]:
        return {
            factor_cols[
                cell
            ]: f"try_divide(1D, sum({cell} * _row_factor / {target}) {window})"
            for cell, target in column_targets.items()
        }

    current_df = with_columns(
        seed_df, **dict.fromkeys([*factor_cols.values(), "_row_factor"], "1D")
    )
    for iteration in range(1, num_iterations + 1):
        current_df = with_columns(
            current_df, _row_factor=f"try_divide({row_target}, {row_sum})"
        )
        if all_groups_small:
            current_df = with_columns(
                current_df, **build_factor_exprs(window_clause(keys))
            )
        else:
            group_factors_df = current_df.groupBy(*keys).agg(
                *aliased_exprs(**build_factor_exprs())
            )
            base_df = (
                current_df.drop(*factor_cols.values())
                if iteration == num_iterations
                else seed_df
            )
            current_df = lookup_join(base_df, group_factors_df, keys)
    fitted_exprs = {
        cell: f"{cell} * _row_factor * {factor}" for cell, factor in factor_cols.items()
    }
    return with_columns(current_df, **fitted_exprs).select(*df.columns)
