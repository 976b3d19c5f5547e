"""Reporting views of the fuel data: pivoted by fuel class, or per record with shares."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import null_to_nan, finite_or_null, strict_sum
from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.reshape import pivot_sums
from fleetmix.plans.lines import filter_fuel_for_estimate
from fleetmix.sources.tables import FUEL
from fleetmix.vocabulary import FUEL_COLUMNS, FUEL_KEY, MUNICIPALITY_YEAR_KEY


def build_fuel_matrix(fuel: DataFrame) -> DataFrame:
    """Pivot fuel classes per municipality and year; null if absent or if any count is missing."""
    records = filter_fuel_for_estimate(fuel).filter("municipio IS NOT NULL")
    sums = pivot_sums(
        records,
        MUNICIPALITY_YEAR_KEY,
        "combustivel",
        null_to_nan("quantidade"),
        FUEL_COLUMNS,
    )
    return with_columns(sums, **{name: finite_or_null(name) for name in FUEL_COLUMNS})


def add_municipal_shares(fuel: DataFrame) -> DataFrame:
    """Add each record's municipality-year `total` (null if any count is missing) and its `share`.

    A window would send all of the largest municipality's records to one task, so the totals are
    aggregated separately and joined back to avoid skew.
    """
    records = fuel.select(
        *FUEL_KEY, *aliased_exprs(quantidade=finite_or_null("quantidade"))
    )
    totals = records.groupBy(*MUNICIPALITY_YEAR_KEY).agg(
        *aliased_exprs(total=strict_sum("quantidade"))
    )
    return with_columns(
        lookup_join(records, totals, MUNICIPALITY_YEAR_KEY),
        share="try_divide(quantidade, total)",
    )


def municipal_fuel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per municipality and year, with a column per fuel class."""
    return build_fuel_matrix(FUEL.read(spark, data_dir))


def fuel_line_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fuel record with its share of its municipality's yearly total."""
    return add_municipal_shares(FUEL.read(spark, data_dir))
