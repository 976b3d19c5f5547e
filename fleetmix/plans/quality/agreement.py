"""Coverage checks and reconciliation between the fuel and vehicle type sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.sql import aliased_exprs, listed, literal
from fleetmix.plans.estimate.model import build_state_totals
from fleetmix.plans.lines import compute_municipal_fleet_sizes, presence
from fleetmix.sources.tables import read_sources
from fleetmix.vocabulary import (
    FUEL_COLUMNS,
    MUNICIPALITY_YEAR_KEY,
    STATE_YEAR_KEY,
    TYPE_COLUMNS,
)


def compute_coverage(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Report which sources cover each state-year, and which fuel classes and types lack a total."""
    in_fuel = f"coalesce({listed(FUEL_COLUMNS)}) IS NOT NULL"
    in_types = f"({' OR '.join(f'has_{name}' for name in TYPE_COLUMNS)})"
    coverage_columns = aliased_exprs(
        presence=presence(in_fuel, in_types),
        missing_classes=_null_column_labels_expr(FUEL_COLUMNS),
        missing_types=_null_column_labels_expr(TYPE_COLUMNS),
    )
    return (
        build_state_totals(fuel, types)
        .select(*STATE_YEAR_KEY, *coverage_columns)
        .filter("presence IS NOT NULL")
    )


def reconcile_source_totals(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Return both sources' totals per municipality and year, with their difference and ratio."""
    return compute_municipal_fleet_sizes(fuel, types).select(
        *MUNICIPALITY_YEAR_KEY,
        *aliased_exprs(
            presence=presence("fuel_total IS NOT NULL", "type_total IS NOT NULL")
        ),
        "fuel_total",
        "type_total",
        *aliased_exprs(
            gap="fuel_total - type_total", ratio="try_divide(fuel_total, type_total)"
        ),
    )


def state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing data per state-year, which exposes states the sources spell differently."""
    return compute_coverage(*read_sources(spark, data_dir))


def municipal_tally_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sources per municipality and year, including those found in only one source."""
    return reconcile_source_totals(*read_sources(spark, data_dir))


def _null_column_labels_expr(label_by_column: Mapping[str, str]) -> str:
    label_exprs = (
        f"IF({name} IS NULL, {literal(label)}, NULL)"
        for name, label in label_by_column.items()
    )
    return f"sort_array(array_compact(array({listed(label_exprs)})))"
