"""Monthly releases of the estimate, each using the revisions and editions known at month end."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.calendar import format_month, to_utc_month
from fleetmix.functions.counts import null_to_nan
from fleetmix.functions.sql import with_columns, aliased_exprs, listed, window_clause
from fleetmix.operators.lineage import materialize
from fleetmix.plans.estimate import model
from fleetmix.plans.estimate.jobs import ESTIMATE_SCHEMA
from fleetmix.plans.lines import IS_KEPT_TYPE, filter_types_for_estimate, union_sources
from fleetmix.plans.revisions.history import (
    explode_periods_by_month,
    compute_monthly_totals,
)
from fleetmix.sources.csv import write_csv_files
from fleetmix.sources.paths import create_scratch_folder, scratch_scope
from fleetmix.sources.stored import StoredTable
from fleetmix.sources.tables import EDITIONS, FUEL, REVISIONS, TYPES
from fleetmix.vocabulary import ESTIMATE_KEY, STATE_YEAR_KEY

RELEASES_TABLE = "fleet_releases"

_MONTH_PARTITION_EXPR = "int(replace(as_of, '-'))"
_RELEASE_SCHEMA = (
    f"as_of string, {ESTIMATE_SCHEMA}, previous_qtde double, is_new boolean"
)


def open_releases(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the releases table, partitioned by month. `read([202503])` loads only March 2025."""
    return StoredTable(
        spark, f"{output_dir}/{RELEASES_TABLE}", _RELEASE_SCHEMA, _MONTH_PARTITION_EXPR
    )


def compute_monthly_estimates(
    fuel: DataFrame,
    types: DataFrame,
    revisions: DataFrame,
    editions: DataFrame,
    months: Collection[int],
) -> DataFrame:
    """Compute the estimate `as_of` each month, reading `fuel` and `types` once for all months."""
    keys = ["as_of", *STATE_YEAR_KEY]
    totals = compute_monthly_totals(
        fuel, revisions, months
    ), _compute_monthly_type_totals(types, editions, months)
    wide_totals = model.to_wide_totals(
        model.pivot_totals(union_sources(*totals, keys), keys)
    )
    return model.allocate_and_unpivot(
        model.scale_type_totals(
            model.add_correction_factor(wide_totals, ["as_of", "ano"])
        ),
        keys,
    )


def publish_releases(
    fuel: DataFrame,
    types: DataFrame,
    revisions: DataFrame,
    editions: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Publish a release for each month in which a revision or edition arrived; return all releases.

    A release consists of a `fleet_releases` partition and the file `fleet_release_<yyyy-MM>.csv`.
    It becomes immutable once a later month is released. The latest release is overwritten only if
    new data for that month changes it. The table is committed last, for all months at once.
    """
    table = open_releases(fuel.sparkSession, output_dir)
    arrival_times = revisions.select("received_at").union(editions.select("issued_at"))
    (arrival_months,) = arrival_times.selectExpr(
        f"collect_set({to_utc_month('received_at')})"
    ).first()
    released_months = table.parts()
    pending_months, all_months = set(arrival_months) - set(
        released_months[:-1]
    ), sorted({*arrival_months, *released_months})
    if not pending_months:
        return table.read()

    with scratch_scope():
        estimates = compute_monthly_estimates(
            fuel, types, revisions, editions, pending_months
        )
        previous_releases = table.read(
            {
                month
                for month, next_month in zip(all_months, all_months[1:])
                if next_month in pending_months
            }
            - pending_months
        )
        with_previous = _add_previous_release(
            estimates.unionByName(previous_releases.select(*estimates.columns)),
            all_months,
        )
        releases = materialize(with_previous.filter(_month_filter_expr(pending_months)))
        if reopened_months := pending_months & set(released_months):
            existing = table.read(reopened_months)
            recomputed = releases.filter(_month_filter_expr(reopened_months))
            if (
                existing.exceptAll(recomputed)
                .union(recomputed.exceptAll(existing))
                .isEmpty()
            ):
                pending_months -= reopened_months
        if pending_months:
            releases = releases.filter(_month_filter_expr(pending_months))
            write_csv_files(
                releases, output_dir, "concat('fleet_release_', as_of)", ESTIMATE_KEY
            )
            table.replace(releases, pending_months)
    return table.read()


def run_releases(
    spark: SparkSession,
    fuel_path: str,
    type_path: str,
    revisions_path: str,
    editions_path: str,
    output_dir: str,
) -> DataFrame:
    """Publish the estimate as of the end of each month that has not been released yet."""
    paths = {
        FUEL: fuel_path,
        TYPES: type_path,
        REVISIONS: revisions_path,
        EDITIONS: editions_path,
    }
    return publish_releases(
        *(table.load(spark, path) for table, path in paths.items()), output_dir
    )


def publish_fleet_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the estimate as monthly releases, so that cited figures stay reproducible."""
    paths = (table.path(data_dir) for table in (FUEL, TYPES, REVISIONS, EDITIONS))
    return run_releases(spark, *paths, create_scratch_folder(spark, "releases"))


def _compute_monthly_type_totals(
    types: DataFrame, editions: DataFrame, months: Collection[int]
) -> DataFrame:
    """Compute the state type totals as of each month.

    Each edition of a state-year is aggregated once and is valid until the next edition's month.
    """
    type_counts = types.unionByName(editions, allowMissingColumns=True)
    # Set excluded types to null instead of dropping them: an edition with no included types must
    # still supersede the previous one.
    masked = with_columns(type_counts, tipo=f"IF({IS_KEPT_TYPE}, tipo, NULL)")
    totals = masked.groupBy(*STATE_YEAR_KEY, "issued_at", "tipo").agg(
        *aliased_exprs(qtde=f"sum({null_to_nan('qtde')})")
    )
    edition_totals = totals.groupBy(*STATE_YEAR_KEY, "issued_at").agg(
        *aliased_exprs(totals="collect_list(struct(tipo, qtde))")
    )
    with_start_month = with_columns(edition_totals, since=to_utc_month("issued_at"))
    periods = with_columns(
        with_start_month,
        until=f"lead(since) {window_clause(STATE_YEAR_KEY, ['issued_at'])}",
    )
    monthly_totals = explode_periods_by_month(periods, months).selectExpr(
        "as_of", *STATE_YEAR_KEY, "inline(totals)"
    )
    return with_columns(
        filter_types_for_estimate(monthly_totals), as_of=format_month("as_of")
    )


def _add_previous_release(releases: DataFrame, months: list[int]) -> DataFrame:
    month_window = window_clause(ESTIMATE_KEY, ["as_of"])
    release_index = (
        f"array_position(array({listed(map(str, months))}), {_MONTH_PARTITION_EXPR})"
    )
    is_consecutive = f"(lag({release_index}) {month_window} <=> {release_index} - 1)"
    previous_expr = f"IF({is_consecutive}, lag(qtde) {month_window}, NULL)"
    return with_columns(
        releases, previous_qtde=previous_expr, is_new=f"NOT {is_consecutive}"
    )


def _month_filter_expr(months: Collection[int]) -> str:
    return f"{_MONTH_PARTITION_EXPR} IN ({listed(map(str, months))})"
