"""Incremental, exactly-once workbook ingestion, using a ledger to track processed files."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetmix.functions.counts import sum_or_zero, strict_sum
from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.operators.lineage import materialize
from fleetmix.plans.ingest.jobs import TYPE_TOTALS_SCHEMA, aggregate_types_by_file
from fleetmix.plans.ingest.rejects import report_rejected_files
from fleetmix.sources.folders import Folder, fetch_files, unpack_files
from fleetmix.sources.paths import create_scratch_folder, scratch_scope
from fleetmix.sources.stages import load_stage, save_stage
from fleetmix.sources.stored import SINGLE_PARTITION, StoredTable
from fleetmix.sources.tables import FUEL, FUEL_WORKBOOKS, TYPE_WORKBOOKS
from fleetmix.sources.workbooks import (
    FUEL_SHEET_LAYOUT,
    decode_workbooks,
    select_data_rows,
)
from fleetmix.vocabulary import STATE_YEAR_KEY

RECORDS_BY_RUN_STAGE = "fuel_lines_by_run"

# Runs replayed by the queries: an initial load, a catch-up load, and a run with no new files.
RUN_CUTOFFS = (datetime(2022, 2, 1, tzinfo=UTC), None, None)

_LEDGER_ENTRY_SCHEMA = "file_name string, run int, ano string, loaded boolean"


def open_fuel_ledger(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the fuel ledger: one row per processed file, with its run, load status and counts."""
    schema = f"{_LEDGER_ENTRY_SCHEMA}, lines bigint, vehicles double"
    return StoredTable(spark, f"{output_dir}/fuel_ledger", schema, SINGLE_PARTITION)


def read_ingested_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the fuel records of all committed runs."""
    records = load_stage(
        spark, output_dir, RECORDS_BY_RUN_STAGE, f"{FUEL.schema}, run int"
    )
    return records.filter(
        f"run <= {open_fuel_ledger(spark, output_dir).last_batch()}"
    ).drop("run")


def run_incremental_ingest(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load the fuel workbooks not yet in the ledger, without opening any other file.

    Each run stages its records in its own partition, then appends its files to the ledger. That
    append is the commit: uncommitted records are ignored on read and overwritten by the next run.
    """
    ledger = open_fuel_ledger(spark, output_dir)
    run = max(ledger.last_batch(), 0) + 1
    new_files = _fetch_new_files(
        Folder.listed(spark, input_dir).entries(spark), input_dir, ledger
    )
    entry_exprs = aliased_exprs(
        run=str(run),
        loaded="count(problem) = 0",
        lines="count(sheet_row)",
        vehicles=sum_or_zero("quantidade"),
    )
    with scratch_scope():
        decoded = materialize(decode_workbooks(new_files, FUEL_SHEET_LAYOUT))
        records = select_data_rows(decoded).select(*FUEL.columns)
        save_stage(records, output_dir, f"{RECORDS_BY_RUN_STAGE}/run={run}")
        ledger.append(decoded.groupBy("file_name", "ano").agg(*entry_exprs), batch=run)
    file_statuses = with_columns(
        ledger.read(), problem="IF(loaded, NULL, 'unreadable')"
    )
    report_rejected_files(file_statuses, output_dir, "fuel_ledger")
    return ledger.read()


def open_incremental_type_totals(spark: SparkSession, table_dir: str) -> StoredTable:
    """Open the state totals per included type, each with its file count and first and last run."""
    schema = f"{TYPE_TOTALS_SCHEMA}, files bigint, first_run int, last_run int"
    return StoredTable(spark, table_dir, schema, SINGLE_PARTITION)


def open_type_ledger(totals_table: StoredTable) -> StoredTable:
    """Open the type ledger: one row per processed file, with either its `problem` or `totals`."""
    schema = f"{_LEDGER_ENTRY_SCHEMA}, problem string, totals array<struct<uf string, tipo string, qtde double>>"
    return StoredTable(
        totals_table.spark, f"{totals_table.folder}/ledger", schema, SINGLE_PARTITION
    )


def add_type_workbooks(
    totals_table: StoredTable, file_names: DataFrame, input_dir: str, run: int
) -> None:
    """Merge the listed files into `totals_table`, skipping those already in its ledger.

    Per-file totals are appended to the ledger first, then all entries since the table's last run
    are merged. A run that fails between the two steps is recovered without re-reading its files.
    """
    ledger = open_type_ledger(totals_table)
    keys = [*STATE_YEAR_KEY, "tipo"]
    total_expr = strict_sum("qtde")
    new_entries = aggregate_types_by_file(
        _fetch_new_files(file_names, input_dir, ledger)
    )
    ledger.append(with_columns(new_entries, run=str(run), loaded="problem IS NULL"))
    report_rejected_files(ledger.read(), totals_table.folder, "files")

    pending_entries = ledger.read().filter(f"run > {totals_table.last_batch()}")
    increments = pending_entries.selectExpr("ano", "inline(totals)", "1L", "run", "run")
    measures = aliased_exprs(
        qtde=total_expr,
        files="sum(files)",
        first_run="min(first_run)",
        last_run="max(last_run)",
    )
    totals_table.replace(
        totals_table.read().union(increments).groupBy(*keys).agg(*measures), batch=run
    )


def run_incremental_type_ingest(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Merge the type workbooks not yet in the ledger into the stored state totals."""
    totals_table = open_incremental_type_totals(
        spark, f"{output_dir}/growing_type_totals"
    )
    file_names = Folder.listed(spark, input_dir).entries(spark)
    add_type_workbooks(
        totals_table, file_names, input_dir, run=max(totals_table.last_batch(), 0) + 1
    )
    return totals_table.read()


def replay_incremental_loads(
    packed_files: DataFrame,
    ingest_fn: Callable[[SparkSession, str, str], DataFrame],
    output_dir: str,
    cutoffs: Sequence[datetime | None] = RUN_CUTOFFS,
) -> DataFrame:
    """Run the incremental `ingest_fn` on packed files once per cutoff and return the last result.

    Each run sees the files modified before its cutoff, or all files if the cutoff is None.
    """
    spark = packed_files.sparkSession
    landing_dir = create_scratch_folder(spark, "inbox")
    is_unpacked = lit(False)
    for cutoff in cutoffs:
        has_arrived = lit(True) if cutoff is None else col("modified_at") < cutoff
        unpack_files(packed_files.filter(has_arrived & ~is_unpacked), landing_dir)
        result = ingest_fn(spark, landing_dir, output_dir)
        is_unpacked = has_arrived
    return result


def ingest_new_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fuel workbooks incrementally, batched by arrival time, and return the ledger."""
    packed_files = FUEL_WORKBOOKS.read(spark, data_dir)
    return replay_incremental_loads(
        packed_files, run_incremental_ingest, create_scratch_folder(spark, "ledger")
    )


def ingest_new_type_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the type workbooks incrementally, batched by arrival time, and return the totals."""
    packed_files = TYPE_WORKBOOKS.read(spark, data_dir)
    return replay_incremental_loads(
        packed_files,
        run_incremental_type_ingest,
        create_scratch_folder(spark, "ledger"),
    )


def _fetch_new_files(
    file_names: DataFrame, input_dir: str, ledger: StoredTable
) -> DataFrame:
    return fetch_files(file_names.join(ledger.read(), "file_name", "anti"), input_dir)
