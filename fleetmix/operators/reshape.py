"""Reshape between long format (one row per category) and wide format (one column per category)."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from fleetmix.functions.sql import aliased_exprs, listed, literal


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    value_expr: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key, summing `value_expr`. `columns` maps output names to categories.

    A column is null if its category has no rows. This needs one shuffle, whereas `pivot` needs two.
    """
    sum_exprs = {
        name: f"sum(IF({category_col} = {literal(category)}, {value_expr}, NULL))"
        for name, category in columns.items()
    }
    return df.groupBy(*keys).agg(*aliased_exprs(**sum_exprs))


def unstack(
    df: DataFrame, id_cols: Sequence[str], row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Expand each row into one per entry of `row_exprs`, which maps new columns to expressions.

    All entries must define the same columns. Null values and partitioning are preserved.
    """
    row_exprs = list(row_exprs)
    names = list(row_exprs[0])
    values = listed(row[name] for row in row_exprs for name in names)
    return df.selectExpr(
        *id_cols, f"stack({len(row_exprs)}, {values}) AS ({listed(names)})"
    )


def unpivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    columns: Mapping[str, str],
    build_measures: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Unpivot to one row per entry of `columns`, with the expressions from `build_measures(name)`.

    Expressions are evaluated before unpivoting, so window functions sort as few rows as possible.
    """
    wide_exprs, row_exprs = {}, []
    for name, category in columns.items():
        row = {category_col: literal(category)}
        for measure, expr in build_measures(name).items():
            row[measure] = f"_{name}_{measure}"
            wide_exprs[row[measure]] = expr
        row_exprs.append(row)
    return unstack(df.select(*keys, *aliased_exprs(**wide_exprs)), keys, row_exprs)


def unpivot_non_null(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Unpivot to one row per non-null value in `columns`. This is the inverse of `pivot_sums`."""
    row_exprs = (
        {category_col: literal(category), value_col: name}
        for name, category in columns.items()
    )
    return unstack(df, keys, row_exprs).filter(f"{value_col} IS NOT NULL")
