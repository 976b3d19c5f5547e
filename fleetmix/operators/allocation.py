"""Rules for allocating a pool of vehicles among claimants, as SQL expressions over a wide row.

Null inputs and division by zero yield null; no defaults are imputed. Shares are computed by
dividing before multiplying, because the reverse order can move a value across a rounding tie.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetmix.functions.counts import strict_row_sum, round_half_even
from fleetmix.functions.sql import if_else_nullable, with_columns


class Allocation(NamedTuple):
    """SQL expressions for the allocated amount and whether the claim was capped."""

    amount: str
    was_cut: str


def pro_rata(pool: str, weight: str, total_weight: str) -> str:
    """Return the unrounded share of `pool` that is proportional to `weight`."""
    return f"(try_divide({weight}, {total_weight}) * {pool})"


def residual(pool: str, allocated: Iterable[str]) -> str:
    """Return `pool` minus the `allocated` amounts. The result can be negative."""
    return f"({' - '.join([pool, *allocated])})"


def allocate_capped(claim: str, capacity: str, ahead: Sequence[str] = ()) -> Allocation:
    """Allocate the rounded claim if it fits within `capacity`, otherwise the remaining capacity.

    `ahead` lists the higher-priority amounts that already count against the capacity.
    """
    is_capped = (
        f"({claim} > {capacity} OR {strict_row_sum([*ahead, claim])} > {capacity})"
    )
    return Allocation(
        if_else_nullable(is_capped, residual(capacity, ahead), round_half_even(claim)),
        is_capped,
    )


def allocate_greedily(
    df: DataFrame, budgets_by_column: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add allocation columns in order, setting each to the smaller of its two remaining budgets.

    `budgets_by_column` maps each new column to the two budget columns it draws from.
    """
    columns_by_budget: dict[str, list[str]] = {}
    amounts = {}
    for column, budgets in budgets_by_column.items():
        first, second = (
            residual(budget, columns_by_budget.get(budget, ())) for budget in budgets
        )
        amounts[column] = f"least({first}, {second})"
        for budget in budgets:
            columns_by_budget.setdefault(budget, []).append(column)
    return with_columns(df, **amounts)
