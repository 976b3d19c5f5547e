"""Revised vehicle type counts. Each edition replaces a whole state-year; only the latest applies."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import null_to_nan, finite_or_null
from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.operators.joins import null_safe_join, lookup_join
from fleetmix.operators.lineage import Measured, materialize_with_metrics
from fleetmix.operators.reshape import pivot_sums
from fleetmix.plans.estimate.jobs import ESTIMATE_NAME, ESTIMATE_SCHEMA
from fleetmix.plans.estimate.model import estimate_fleet
from fleetmix.plans.estimate.scenarios import find_changed_cells
from fleetmix.plans.lines import filter_types_for_estimate
from fleetmix.sources.paths import create_scratch_folder
from fleetmix.sources.stages import COLLECT_YEAR_PARTITIONS, year_partition_filter
from fleetmix.sources.stored import StoredTable
from fleetmix.sources.tables import EDITIONS, FUEL, TYPES, read_sources
from fleetmix.vocabulary import MUNICIPALITY_YEAR_KEY, STATE_YEAR_KEY


def get_estimate_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the year-partitioned estimate table. `refreshed` flags years changed by an edition."""
    return StoredTable(
        spark, f"{output_dir}/{ESTIMATE_NAME}", f"{ESTIMATE_SCHEMA}, refreshed boolean"
    )


def store_estimate(table: StoredTable, fuel_df: DataFrame, types_df: DataFrame) -> None:
    """Overwrite the stored estimate using the originally published counts."""
    table.replace(with_columns(estimate_fleet(fuel_df, types_df), refreshed="false"))


def apply_editions(
    table: StoredTable, fuel_df: DataFrame, types_df: DataFrame, editions_df: DataFrame
) -> None:
    """Recompute the years affected by `editions_df`. Other years are neither read nor written.

    An edition changes its year's correction factor, so the whole year is recomputed, and
    `editions_df` must contain all editions for the affected years.
    """
    latest_editions = _get_latest_editions(editions_df)
    years = latest_editions.metrics["years"]
    if not years:
        return
    current_types_df = _tag_edited_rows(types_df, editions_df, latest_editions).filter(
        "edit != 'removed'"
    )
    estimate_df = estimate_fleet(
        fuel_df.filter(year_partition_filter(years)), current_types_df
    )
    refreshed_years_df = latest_editions.frame.selectExpr(
        "ano", "true AS refreshed"
    ).distinct()
    table.replace(
        null_safe_join(estimate_df, refreshed_years_df, ["ano"]).fillna(
            {"refreshed": False}
        ),
        years,
    )


def run_refresh(
    spark: SparkSession,
    fuel_path: str,
    type_path: str,
    editions_path: str,
    output_dir: str,
) -> DataFrame:
    """Apply revised type counts to the stored estimate, building it first if it does not exist."""
    fuel_df = FUEL.load(spark, fuel_path)
    types_df = TYPES.load(spark, type_path)
    table = get_estimate_table(spark, output_dir)
    if not table.exists():
        store_estimate(table, fuel_df, types_df)
    apply_editions(table, fuel_df, types_df, EDITIONS.load(spark, editions_path))
    return table.read()


def diff_type_totals(types_df: DataFrame, editions_df: DataFrame) -> DataFrame:
    """Return the municipal type totals `added`, `dropped` or `changed` by the latest editions."""
    edited_df = _tag_edited_rows(
        types_df, editions_df, _get_latest_editions(editions_df)
    ).filter("edit != 'kept'")
    keys = [*MUNICIPALITY_YEAR_KEY, "tipo"]
    pivot_columns = {"old": "removed", "new": "added"}
    totals_df = pivot_sums(
        filter_types_for_estimate(edited_df),
        keys,
        "edit",
        null_to_nan("qtde"),
        pivot_columns,
    )
    outcome_expr = "IF(old IS NULL, 'added', IF(new IS NULL, 'dropped', 'changed'))"
    diff_df = totals_df.select(
        *keys,
        *aliased_exprs(
            outcome=outcome_expr,
            qtde_before=finite_or_null("old"),
            qtde_after=finite_or_null("new"),
        ),
    )
    return diff_df.filter("outcome != 'changed' OR NOT qtde_before <=> qtde_after")


def diff_estimate_cells(
    fuel_df: DataFrame, types_df: DataFrame, editions_df: DataFrame
) -> DataFrame:
    """Return the estimate cells that change when the latest editions are applied."""
    latest_editions = _get_latest_editions(editions_df)
    fuel_df = with_columns(
        fuel_df.filter(year_partition_filter(latest_editions.metrics["years"])),
        edit="'kept'",
    )
    return find_changed_cells(
        fuel_df, _tag_edited_rows(types_df, editions_df, latest_editions)
    )


def refresh_fleet_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the estimate, then recompute only the years with revised type counts."""
    input_paths = (table.path(data_dir) for table in (FUEL, TYPES, EDITIONS))
    return run_refresh(spark, *input_paths, create_scratch_folder(spark, "refresh"))


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipal type totals that revised counts add, drop or change."""
    return diff_type_totals(TYPES.read(spark, data_dir), EDITIONS.read(spark, data_dir))


def edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published cells of the estimate that a refresh would change or add."""
    return diff_estimate_cells(
        *read_sources(spark, data_dir), EDITIONS.read(spark, data_dir)
    )


def _get_latest_editions(editions_df: DataFrame) -> Measured:
    latest_df = editions_df.groupBy(*STATE_YEAR_KEY).agg(
        *aliased_exprs(issued_at="max(issued_at)")
    )
    return materialize_with_metrics(latest_df, years=COLLECT_YEAR_PARTITIONS)


def _tag_edited_rows(
    types_df: DataFrame, editions_df: DataFrame, latest_editions: Measured
) -> DataFrame:
    """Return the affected years' type rows, with `edit` set to `kept`, `removed` or `added`."""
    original_df = lookup_join(
        types_df.filter(year_partition_filter(latest_editions.metrics["years"])),
        latest_editions,
        STATE_YEAR_KEY,
    )
    revised_df = lookup_join(
        editions_df, latest_editions, [*STATE_YEAR_KEY, "issued_at"], "semi"
    )
    return with_columns(
        original_df, edit="IF(issued_at IS NULL, 'kept', 'removed')"
    ).unionByName(with_columns(revised_df, edit="'added'"))
