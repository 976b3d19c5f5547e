"""Incrementally maintain state-level fuel totals from a stream of corrections and withdrawals.

The fuel counts are loaded once into a `StoredTally` and subtotalled per partition. Each micro-batch
merges its revisions, recomputes subtotals for the affected partitions only, and sums all subtotals.
Nothing is ever subtracted, so correcting a count of any size leaves no residual rounding error.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import null_to_nan, strict_sum
from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.plans.lines import filter_fuel_for_estimate
from fleetmix.plans.revisions.merge import StoredTally
from fleetmix.sources.paths import create_scratch_folder
from fleetmix.sources.stored import SINGLE_PARTITION, StoredTable
from fleetmix.sources.tables import FUEL, REVISIONS
from fleetmix.streaming.runner import (
    RunningJob,
    start_table_stream,
    read_data_folder_stream,
)
from fleetmix.streaming.tallies import FUEL_TOTALS_SCHEMA
from fleetmix.vocabulary import STATE_YEAR_KEY

_TOTAL_KEY = (*STATE_YEAR_KEY, "combustivel")


def start_revised_totals(
    revisions: DataFrame, fuel: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain `revised_fuel_totals`: totals of the static `fuel` data with revisions applied.

    A total is omitted while any of its counts is null, or once all of its keys are withdrawn.
    `fuel` is read only when the job first starts.
    """
    spark = fuel.sparkSession
    folder = f"{output_dir}/revised_fuel_totals"
    table = StoredTable(spark, folder, FUEL_TOTALS_SCHEMA, SINGLE_PARTITION)
    counts_store = StoredTally.open_or_build(f"{folder}/tally", fuel)
    subtotals_schema = f"{FUEL_TOTALS_SCHEMA}, tally_part int"
    subtotals_table = StoredTable(
        spark, f"{folder}/subtotals", subtotals_schema, "tally_part"
    )

    def recompute_totals(
        counts_df: DataFrame, partitions: list[int] | None = None, batch_id: int = -1
    ) -> None:
        partitioned_df = with_columns(
            filter_fuel_for_estimate(counts_df), tally_part=counts_store.published.part
        )
        agg_exprs = aliased_exprs(quantidade=f"sum({null_to_nan('quantidade')})")
        subtotals_table.replace(
            partitioned_df.groupBy("tally_part", *_TOTAL_KEY).agg(*agg_exprs),
            partitions,
        )
        totals_df = (
            subtotals_table.read()
            .groupBy(*_TOTAL_KEY)
            .agg(*aliased_exprs(quantidade=strict_sum("quantidade")))
        )
        table.replace(totals_df.filter("quantidade IS NOT NULL"), batch=batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = counts_store.merge(batch_df)
        recompute_totals(
            counts_store.read(affected_partitions), affected_partitions, batch_id
        )

    if not table.exists():
        recompute_totals(counts_store.published.read())
    return start_table_stream(table, revisions, process_batch, interval=interval)


def stream_revised_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the revision stream to the fuel counts and return the resulting state totals."""
    revisions = read_data_folder_stream(spark, REVISIONS, data_dir)
    fuel = FUEL.read(spark, data_dir)
    return start_revised_totals(
        revisions, fuel, create_scratch_folder(spark, "stream")
    ).result()
