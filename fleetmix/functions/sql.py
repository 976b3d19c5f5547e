"""Helpers for building SQL literals and conditions, and applying SQL expressions to DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_exprs(**columns: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for `select` and `agg`."""
    return [expr(f"{sql} AS `{name}`") for name, sql in columns.items()]


def with_columns(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. An expression can reference new columns listed before it."""
    return frame.withColumns({name: expr(sql) for name, sql in columns.items()})


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def listed(exprs: Iterable[str]) -> str:
    """Join SQL expressions into a comma-separated list."""
    return ", ".join(exprs)


def is_in(value: str, labels: Iterable[str]) -> str:
    """Check whether `value` exactly matches one of `labels`. Returns null for a null value."""
    return f"{value} IN ({listed(map(literal, labels))})"


def is_not_in(value: str, labels: Iterable[str]) -> str:
    """Check whether `value` is not in `labels`. Unlike `NOT IN`, this is true for a null value."""
    return f"({value} IS NULL OR NOT {is_in(value, labels)})"


def recode(value: str, groups: Mapping[str, Iterable[str]]) -> str:
    """Map `value` to the name of the group that contains it, or null if none does."""
    cases = (
        f"WHEN {is_in(value, group)} THEN {literal(name)}"
        for name, group in groups.items()
    )
    return f"CASE {' '.join(cases)} END"


def if_else_nullable(condition: str, if_true: str, if_false: str) -> str:
    """Build a conditional that is null for a null condition, where `IF` would return `if_false`."""
    return f"CASE WHEN {condition} THEN {if_true} WHEN NOT ({condition}) THEN {if_false} END"


def window_clause(
    partition_by: Iterable[str], order_by: Iterable[str] = (), frame: str = ""
) -> str:
    """Build an `OVER` clause from partition keys, with an optional ordering and window frame."""
    order_sql = listed(order_by)
    return f"OVER (PARTITION BY {listed(partition_by)} {'ORDER BY ' + order_sql if order_sql else ''} {frame})"
