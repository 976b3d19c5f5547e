"""Monitor the stream of fuel revisions, which may arrive late, out of order or duplicated."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.calendar import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    epoch_period_index,
    to_utc_date,
)
from fleetmix.functions.counts import finite_or_null
from fleetmix.functions.sql import with_columns, aliased_exprs, window_clause
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize_with_metrics
from fleetmix.plans.revisions.merge import open_key_totals
from fleetmix.sources.paths import create_scratch_folder
from fleetmix.sources.stored import SINGLE_PARTITION, StoredTable
from fleetmix.sources.tables import FUEL, REVISIONS
from fleetmix.streaming.runner import (
    RunningJob,
    deduplicate_revisions,
    start_table_stream,
    read_data_folder_stream,
)
from fleetmix.vocabulary import FUEL_KEY, MUNICIPALITY_KEY

LATE_THRESHOLD_MICROS = MICROS_PER_DAY
SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE
ALERT_FACTOR = 2

_ACTIVITY_SCHEMA = (
    "day date, uf string, revisions bigint, withdrawals bigint, "
    "late bigint, last_received timestamp"
)
_ALERTS_SCHEMA = (
    "revision_id bigint, ano string, uf string, municipio string, combustivel string, "
    "published double, quantidade double, reason string"
)
_BURSTS_SCHEMA = (
    "uf string, municipio string, first_at timestamp, last_at timestamp, "
    "revisions bigint, withdrawals bigint"
)


def start_activity(
    revisions: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain `revision_activity`: daily revision, withdrawal and late-arrival counts by state."""
    folder = f"{output_dir}/revision_activity"
    table = StoredTable(
        revisions.sparkSession, folder, _ACTIVITY_SCHEMA, SINGLE_PARTITION
    )
    agg_exprs = aliased_exprs(
        revisions="count(*)",
        withdrawals="count_if(withdrawn)",
        late=f"count_if(unix_micros(received_at) - unix_micros(revised_at) > {LATE_THRESHOLD_MICROS})",
        last_received="max(received_at)",
    )
    dated_df = with_columns(
        deduplicate_revisions(revisions), day=to_utc_date("revised_at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df, batch=batch_id)

    return start_table_stream(
        table,
        dated_df.groupBy("day", "uf").agg(*agg_exprs),
        process_batch,
        "complete",
        interval,
    )


def detect_revision_alerts(revisions: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return revisions that withdraw, null out or sharply change a positive published count."""
    matched_df = lookup_join(
        counts_df, revisions.select(*FUEL_KEY).distinct(), FUEL_KEY, "semi", sparse=True
    )
    published_df = matched_df.withColumnRenamed("quantidade", "published")
    cleaned_df = with_columns(
        revisions, quantidade=f"IF(withdrawn, NULL, {finite_or_null('quantidade')})"
    )
    reason_expr = f"""CASE WHEN withdrawn THEN 'withdrawn'
        WHEN quantidade IS NULL THEN 'blank'
        WHEN quantidade > published * {ALERT_FACTOR} THEN 'rise'
        WHEN quantidade < published / {ALERT_FACTOR} THEN 'fall' END"""
    return (
        lookup_join(cleaned_df, published_df.filter("published > 0"), FUEL_KEY, "inner")
        .select(
            "revision_id",
            *FUEL_KEY,
            "published",
            "quantidade",
            *aliased_exprs(reason=reason_expr),
        )
        .filter("reason IS NOT NULL")
    )


def start_alerts(
    revisions: DataFrame, fuel: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Append each alert from `detect_revision_alerts` to `revision_alerts` exactly once.

    The static `fuel` data is aggregated by key when the job first starts. Each micro-batch reads
    only the partitions of those totals that contain its keys.
    """
    folder = f"{output_dir}/revision_alerts"
    table = StoredTable(fuel.sparkSession, folder, _ALERTS_SCHEMA, SINGLE_PARTITION)
    counts_table = open_key_totals(f"{folder}/published", fuel)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized = materialize_with_metrics(
            batch_df, parts=f"collect_set({counts_table.part})"
        )
        table.append(
            detect_revision_alerts(
                materialized.frame, counts_table.read(materialized.metrics["parts"])
            ),
            batch_id,
        )

    return start_table_stream(
        table, deduplicate_revisions(revisions), process_batch, interval=interval
    )


def preaggregate_bursts(revisions: DataFrame) -> DataFrame:
    """Aggregate revisions by municipality and 30-minute tumbling window into partial bursts.

    A window never spans two bursts. This caps each municipality at 48 rows a day, at any volume.
    """
    valid_df = revisions.filter("uf IS NOT NULL AND municipio IS NOT NULL")
    agg_exprs = aliased_exprs(
        first_at="min(revised_at)",
        last_at="max(revised_at)",
        revisions="count(*)",
        withdrawals="count_if(withdrawn)",
    )
    windowed_df = with_columns(
        valid_df, slot=epoch_period_index("revised_at", SESSION_GAP_MICROS)
    )
    return windowed_df.groupBy(*MUNICIPALITY_KEY, "slot").agg(*agg_exprs).drop("slot")


def unite_bursts(pieces: DataFrame) -> DataFrame:
    """Merge each municipality's partial bursts that overlap or fall within the session gap."""
    preceding_window = window_clause(
        MUNICIPALITY_KEY,
        ["first_at"],
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    gaps_df = with_columns(
        pieces,
        pause=f"unix_micros(first_at) - max(unix_micros(last_at)) {preceding_window}",
    )
    burst_id_expr = f"count_if(pause > {SESSION_GAP_MICROS}) {window_clause(MUNICIPALITY_KEY, ['first_at'])}"
    agg_exprs = aliased_exprs(
        first_at="min(first_at)",
        last_at="max(last_at)",
        revisions="sum(revisions)",
        withdrawals="sum(withdrawals)",
    )
    return (
        with_columns(gaps_df, burst=burst_id_expr)
        .groupBy(*MUNICIPALITY_KEY, "burst")
        .agg(*agg_exprs)
        .drop("burst")
    )


def start_bursts(
    revisions: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain `revision_bursts`: each municipality's revisions, sessionized with a 30-minute gap.

    Each micro-batch appends its own bursts without reading stored data. Bursts that span batches
    are merged by `unite_bursts`, both during compaction and when the table is read.
    """
    folder = f"{output_dir}/revision_bursts"
    table = StoredTable(
        revisions.sparkSession, folder, _BURSTS_SCHEMA, SINGLE_PARTITION
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            unite_bursts(preaggregate_bursts(batch_df)), batch_id, condense=unite_bursts
        )

    job = start_table_stream(
        table, deduplicate_revisions(revisions), process_batch, interval=interval
    )
    return replace(job, view=unite_bursts)


def stream_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the revisions and return total, withdrawal and late counts per day and state."""
    revisions = read_data_folder_stream(spark, REVISIONS, data_dir)
    return start_activity(revisions, create_scratch_folder(spark, "stream")).result()


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the revisions and return an alert for each drastic change to a published count."""
    revisions = read_data_folder_stream(spark, REVISIONS, data_dir)
    fuel = FUEL.read(spark, data_dir)
    return start_alerts(
        revisions, fuel, create_scratch_folder(spark, "stream")
    ).result()


def stream_revision_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the revisions and return each municipality's bursts (sessions)."""
    revisions = read_data_folder_stream(spark, REVISIONS, data_dir)
    return start_bursts(revisions, create_scratch_folder(spark, "stream")).result()
