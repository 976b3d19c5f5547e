"""Version history, point-in-time totals and impact analysis for fuel revisions."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.calendar import format_month, to_utc_month
from fleetmix.functions.counts import null_to_nan, finite_or_null, strict_sum
from fleetmix.functions.sql import with_columns, aliased_exprs, listed, window_clause
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize_with_metrics
from fleetmix.operators.ordered import ordered_scan
from fleetmix.plans.estimate.scenarios import find_changed_cells
from fleetmix.plans.lines import filter_fuel_for_estimate
from fleetmix.plans.revisions.merge import (
    REVISION_PRECEDENCE,
    get_published_counts,
    winners,
)
from fleetmix.sources.tables import FUEL, REVISIONS, read_sources
from fleetmix.vocabulary import FUEL_KEY, STATE_YEAR_KEY


def build_version_history(fuel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one version per revision, with its validity period and the count it `replaced`."""
    distinct_revisions = revisions.select(
        *FUEL_KEY,
        "revised_at",
        "revision_id",
        "withdrawn",
        *aliased_exprs(
            quantidade=f"IF(withdrawn, NULL, {finite_or_null('quantidade')})"
        ),
    ).distinct()
    # The published count has a null timestamp, so it sorts first and version 1 replaces it.
    timeline = ordered_scan(
        distinct_revisions.unionByName(
            get_published_counts(fuel, revisions), allowMissingColumns=True
        ),
        FUEL_KEY,
        ["revised_at", "revision_id"],
        sums={"versions": "int(revision_id IS NOT NULL)"},
        nearest={"entry": "struct(revised_at, quantidade)"},
    )
    return timeline.filter("revision_id IS NOT NULL").select(
        "revision_id",
        *FUEL_KEY,
        *aliased_exprs(
            version="int(versions_so_far)",
            valid_from="revised_at",
            valid_to="entry_after.revised_at",
            withdrawn="withdrawn",
            quantidade="quantidade",
            replaced="entry_before.quantidade",
        ),
    )


def explode_periods_by_month(periods: DataFrame, months: Collection[int]) -> DataFrame:
    """Explode each row into one row per `as_of` month of `months` within [`since`, `until`)."""
    explode_expr = f"explode(CAST(array({listed(map(str, months))}) AS ARRAY<INT>))"
    in_period = "(since IS NULL OR since <= as_of) AND (until IS NULL OR as_of < until)"
    return with_columns(periods, as_of=explode_expr).filter(in_period)


def compute_monthly_totals(
    fuel: DataFrame, revisions: DataFrame, months: Collection[int] | None = None
) -> DataFrame:
    """Compute the state fuel totals as of the end of each month.

    `months` defaults to the months in which revisions were received. Each count is valid for a
    range of months. Counts are pre-aggregated by validity period, so only those few totals are
    exploded by month, never the full fuel table.
    """
    latest_per_month = winners(
        with_columns(revisions, since=to_utc_month("received_at")), [*FUEL_KEY, "since"]
    )
    month_window = window_clause(FUEL_KEY, ["since"])
    period_exprs = aliased_exprs(
        until=f"lead(since) {month_window}",
        winner=f"max({REVISION_PRECEDENCE}) {month_window}",
    )
    periods = materialize_with_metrics(
        latest_per_month.select(*FUEL_KEY, "since", *period_exprs),
        months="collect_set(since)",
    )

    first_revised = periods.frame.groupBy(*FUEL_KEY).agg(
        *aliased_exprs(until="min(since)")
    )
    active_revisions = periods.frame.filter("NOT winner.withdrawn")
    counts = lookup_join(fuel, first_revised, FUEL_KEY, sparse=True).unionByName(
        active_revisions.select(*FUEL_KEY, "since", "until", "winner.quantidade"),
        allowMissingColumns=True,
    )
    group_keys = [*STATE_YEAR_KEY, "combustivel"]
    period_totals = (
        filter_fuel_for_estimate(counts)
        .groupBy(*group_keys, "since", "until")
        .agg(*aliased_exprs(quantidade=f"sum({null_to_nan('quantidade')})"))
    )
    totals = (
        explode_periods_by_month(
            period_totals, periods.metrics["months"] if months is None else months
        )
        .groupBy("as_of", *group_keys)
        .agg(*aliased_exprs(quantidade=strict_sum("quantidade")))
    )
    return with_columns(
        totals.filter("quantidade IS NOT NULL"), as_of=format_month("as_of")
    )


def compute_revision_impact(
    fuel: DataFrame, types: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return the cells of the estimate that change when the revisions are applied."""
    latest = materialize_with_metrics(winners(revisions))
    published = lookup_join(
        fuel, latest.select(*FUEL_KEY, "revision_id"), FUEL_KEY, sparse=True
    )
    upserts = latest.frame.filter("NOT withdrawn").select(*published.columns)
    fuel_diff = with_columns(
        published, edit="IF(revision_id IS NULL, 'kept', 'removed')"
    ).union(with_columns(upserts, edit="'added'"))
    return find_changed_cells(fuel_diff, with_columns(types, edit="'kept'"))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every revised fuel count."""
    return build_version_history(
        FUEL.read(spark, data_dir), REVISIONS.read(spark, data_dir)
    )


def fuel_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the state fuel totals as of the end of each month with revisions."""
    return compute_monthly_totals(
        FUEL.read(spark, data_dir), REVISIONS.read(spark, data_dir)
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published cells of the estimate that the fuel revisions change."""
    return compute_revision_impact(
        *read_sources(spark, data_dir), REVISIONS.read(spark, data_dir)
    )
