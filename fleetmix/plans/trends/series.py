"""Yearly time series per municipality: growth, spike detection and gap filling."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.calendar import format_year
from fleetmix.functions.series import YEAR_WINDOW, lead_year, lag_year
from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.operators.reshape import unpivot_measures
from fleetmix.plans.lines import pivot_municipal_fuel, pivot_municipal_types
from fleetmix.sources.tables import FUEL, TYPES
from fleetmix.vocabulary import (
    FUEL_COLUMNS,
    FUEL_KEY,
    MUNICIPALITY_KEY,
    MUNICIPALITY_YEAR_KEY,
    TYPE_COLUMNS,
)


def compute_fuel_growth(fuel: DataFrame) -> DataFrame:
    """Compute year-over-year growth and the running maximum per municipality and fuel class."""

    def history_exprs(column: str) -> dict[str, str]:
        return {
            "quantidade": column,
            "previous": lag_year(column),
            "peak": f"max({column}) {YEAR_WINDOW}",
        }

    totals = pivot_municipal_fuel(fuel)
    series = unpivot_measures(
        totals, MUNICIPALITY_YEAR_KEY, "combustivel", FUEL_COLUMNS, history_exprs
    )
    return series.filter("quantidade IS NOT NULL").select(
        *FUEL_KEY,
        "quantidade",
        "previous",
        *aliased_exprs(
            change="quantidade - previous", growth="try_divide(quantidade, previous)"
        ),
        "peak",
    )


def detect_spikes(types: DataFrame, factor: int = 5) -> DataFrame:
    """Find municipal type totals over `factor` times those of both adjacent years.

    Both adjacent totals must be positive.
    """

    def adjacent_year_exprs(column: str) -> dict[str, str]:
        return {
            "qtde": column,
            "previous_qtde": lag_year(column),
            "next_qtde": lead_year(column),
        }

    series = unpivot_measures(
        pivot_municipal_types(types),
        MUNICIPALITY_YEAR_KEY,
        "tipo",
        TYPE_COLUMNS,
        adjacent_year_exprs,
    )
    max_adjacent = "greatest(previous_qtde, next_qtde)"
    spikes = series.filter(
        f"previous_qtde > 0 AND next_qtde > 0 AND qtde > {factor} * {max_adjacent}"
    )
    return with_columns(spikes, ratio=f"qtde / {max_adjacent}")


def interpolate_missing_years(types: DataFrame) -> DataFrame:
    """Linearly interpolate missing years in municipal type totals and flag them as `filled`.

    Each total is exploded into one row per year, from its own year up to, but not including, the
    year of the next total. Nothing is extrapolated before the first year or after the last.
    """

    def interval_exprs(column: str) -> dict[str, str]:
        return {
            "total": column,
            "next_total": f"lead({column}) IGNORE NULLS {YEAR_WINDOW}",
            "next_year": f"lead(IF({column} IS NULL, NULL, int(ano))) IGNORE NULLS {YEAR_WINDOW}",
        }

    intervals = unpivot_measures(
        pivot_municipal_types(types),
        MUNICIPALITY_YEAR_KEY,
        "tipo",
        TYPE_COLUMNS,
        interval_exprs,
    )
    intervals = with_columns(
        intervals.filter("total IS NOT NULL"), years="coalesce(next_year - int(ano), 1)"
    )
    return with_columns(intervals, step="explode(sequence(0, years - 1))").select(
        *MUNICIPALITY_KEY,
        "tipo",
        *aliased_exprs(
            ano=format_year("int(ano) + step"),
            qtde="IF(step = 0, total, total + (next_total - total) * step / years)",
            filled="step > 0",
        ),
    )


def municipal_fuel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each municipality's yearly growth in every fuel class."""
    return compute_fuel_growth(FUEL.read(spark, data_dir))


def count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data entry errors: type totals over five times those of both adjacent years."""
    return detect_spikes(TYPES.read(spark, data_dir))


def fill_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the missing years in each municipality's time series per vehicle type."""
    return interpolate_missing_years(TYPES.read(spark, data_dir))
