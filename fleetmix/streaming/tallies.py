"""Streaming jobs that maintain state totals and the fleet estimate as records and workbooks arrive.

Job state is bounded: a few aggregates per state and year, regardless of input volume.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import is_missing, strict_sum
from fleetmix.functions.sql import aliased_exprs, listed
from fleetmix.operators.joins import null_safe_join
from fleetmix.operators.lineage import materialize_with_metrics
from fleetmix.plans.estimate import model
from fleetmix.plans.estimate.jobs import ESTIMATE_SCHEMA
from fleetmix.plans.ingest.ledger import (
    add_type_workbooks,
    open_incremental_type_totals,
)
from fleetmix.plans.lines import filter_fuel_for_estimate
from fleetmix.sources.folders import unpack_files
from fleetmix.sources.paths import create_scratch_folder
from fleetmix.sources.stages import COLLECT_YEAR_PARTITIONS, year_partition_filter
from fleetmix.sources.stored import SINGLE_PARTITION, StoredTable
from fleetmix.sources.tables import FUEL, TYPE_WORKBOOKS, TYPES
from fleetmix.streaming.folder_source import watch_files
from fleetmix.streaming.runner import (
    RunningJob,
    start_table_stream,
    read_data_folder_stream,
)
from fleetmix.vocabulary import FUEL_COLUMNS, STATE_YEAR_KEY, TYPE_COLUMNS

FUEL_TOTALS_SCHEMA = "ano string, uf string, combustivel string, quantidade double"
_SUM_COLUMNS = listed(f"{name} double" for name in FUEL_COLUMNS | TYPE_COLUMNS)
_SUMS_SCHEMA = f"ano string, uf string, {_SUM_COLUMNS}"


def start_fuel_totals(
    fuel: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain `live_fuel_totals` from a fuel stream. A missing count invalidates its total."""
    schema = f"{FUEL_TOTALS_SCHEMA}, lines bigint, blanks bigint"
    table = StoredTable(
        fuel.sparkSession, f"{output_dir}/live_fuel_totals", schema, SINGLE_PARTITION
    )
    agg_exprs = aliased_exprs(
        quantidade=strict_sum("quantidade"),
        lines="count(*)",
        blanks=f"count_if({is_missing('quantidade')})",
    )
    totals_df = (
        filter_fuel_for_estimate(fuel)
        .groupBy(*STATE_YEAR_KEY, "combustivel")
        .agg(*agg_exprs)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df, batch=batch_id)

    return start_table_stream(table, totals_df, write_batch, "complete", interval)


def start_type_totals(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Ingest each new type workbook in `input_dir` into `live_type_totals`, or record it as rejected.

    A file is read when its name first appears, so files should be moved in once they are complete.
    """
    table = open_incremental_type_totals(spark, f"{output_dir}/live_type_totals")

    def write_batch(file_names_df: DataFrame, batch_id: int) -> None:
        add_type_workbooks(table, file_names_df, input_dir, batch_id)

    job = start_table_stream(
        table, watch_files(spark, input_dir), write_batch, interval=interval
    )
    return replace(job, view=lambda totals_df: totals_df.drop("first_run", "last_run"))


def start_estimate(
    fuel: DataFrame, types: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain `live_fleet_estimate` from the fuel and type streams, recomputing affected years.

    Both streams feed a single aggregation, so either can run ahead of the other. The aggregation
    emits only the state-years that changed, but a year's correction factor depends on all of its
    states, so the per-state sums are also upserted into a separate table.
    """
    spark = fuel.sparkSession
    table = StoredTable(spark, f"{output_dir}/live_fleet_estimate", ESTIMATE_SCHEMA)
    sums_table = StoredTable(
        spark, f"{table.folder}/state_sums", _SUMS_SCHEMA, SINGLE_PARTITION
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed = materialize_with_metrics(batch_df, years=COLLECT_YEAR_PARTITIONS)
        years = changed.metrics["years"]
        unchanged_df = null_safe_join(
            sums_table.read(),
            changed.frame.select(*STATE_YEAR_KEY),
            STATE_YEAR_KEY,
            "anti",
        )
        sums_table.replace(unchanged_df.unionByName(changed.frame))
        wide_df = model.to_wide_totals(
            sums_table.read().filter(year_partition_filter(years))
        )
        table.replace(
            model.allocate_and_unpivot(
                model.scale_type_totals(model.add_correction_factor(wide_df))
            ),
            years,
            batch_id,
        )

    return start_table_stream(
        table, model.aggregate_sources(fuel, types), write_batch, "update", interval
    )


def stream_fuel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fuel table to completion and return the state totals."""
    fuel = read_data_folder_stream(spark, FUEL, data_dir)
    return start_fuel_totals(fuel, create_scratch_folder(spark, "stream")).result()


def stream_type_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the type workbooks to completion and return the state totals."""
    input_dir = unpack_files(TYPE_WORKBOOKS.read(spark, data_dir))
    return start_type_totals(
        spark, input_dir, create_scratch_folder(spark, "stream")
    ).result()


def stream_fleet_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fuel and type tables to completion and return the fleet estimate."""
    fuel, types = (
        read_data_folder_stream(spark, table, data_dir) for table in (FUEL, TYPES)
    )
    return start_estimate(fuel, types, create_scratch_folder(spark, "stream")).result()
