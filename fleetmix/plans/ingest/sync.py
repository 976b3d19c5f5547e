"""Incrementally sync the staging tables and the published estimate with the workbook folders.

The ledger records each file's size and modification time at load. A run first sets the version of
the files it is about to reprocess to null, and writes the new versions as its last step. Files left
partially processed by an interrupted run are therefore detected as changed by the next run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.calendar import extract_year
from fleetmix.functions.sql import with_columns, aliased_exprs, literal
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import Measured, materialize_with_metrics
from fleetmix.plans.estimate.jobs import ESTIMATE_NAME, ESTIMATE_SCHEMA
from fleetmix.plans.estimate.model import estimate_fleet
from fleetmix.plans.ingest.jobs import TYPE_TOTALS_SCHEMA, aggregate_types_by_file
from fleetmix.plans.ingest.rejects import report_rejected_files
from fleetmix.sources.csv import write_csv_file
from fleetmix.sources.folders import Folder, fetch_files
from fleetmix.sources.paths import scratch_scope
from fleetmix.sources.stages import YEAR_PARTITION_EXPR, COLLECT_YEAR_PARTITIONS
from fleetmix.sources.stored import SINGLE_PARTITION, StoredTable
from fleetmix.sources.tables import FUEL
from fleetmix.sources.workbooks import FUEL_SHEET_LAYOUT, decode_workbooks
from fleetmix.vocabulary import ESTIMATE_KEY

FILES_PER_PARTITION = 500

_MAX_PARTITIONS_PER_YEAR = 1000
_FILE_KEY = ["tally", "file_name"]
_LEDGER_SCHEMA = (
    "tally string, file_name string, version struct<size bigint, modified_ns bigint>"
)


@dataclass(frozen=True)
class _SyncStage:
    """Staging table for one folder's rows, partitioned by year and a hash of `file_name`."""

    tally: str
    folder: Folder
    table: StoredTable
    decode: Callable[[DataFrame], DataFrame]

    def summary(self) -> str:
        """Return SQL that counts files to load (`fresh`) and collects the `stale` partitions."""
        source_filter = f"tally = {literal(self.tally)}"
        stale_partitions = (
            f"collect_set(IF({source_filter} AND known, {self.table.part}, NULL))"
        )
        return f"named_struct('fresh', count_if({source_filter} AND version IS NOT NULL), 'stale', {stale_partitions})"

    def update(self, changes: Measured) -> None:
        """Rewrite the partitions containing modified or deleted files, and add the new rows."""
        num_files_to_load, stale_partitions = changes.metrics[self.tally]
        if num_files_to_load or stale_partitions:
            files_to_load = changes.frame.filter(
                f"tally = {literal(self.tally)} AND version IS NOT NULL"
            )
            loaded = self.decode(
                fetch_files(files_to_load, self.folder.location, num_files_to_load)
            )
            existing = with_columns(
                self.table.read(stale_partitions), tally=literal(self.tally)
            )
            unchanged = lookup_join(
                existing, changes.select(*_FILE_KEY), _FILE_KEY, "anti"
            ).drop("tally")
            self.table.replace(
                unchanged.union(loaded.select(*unchanged.columns)), stale_partitions
            )

    def of_years(self, years: list[int]) -> DataFrame:
        partitions = self.table.parts()
        return self.table.read(
            [
                partition
                for partition in partitions
                if partition // _MAX_PARTITIONS_PER_YEAR in years
            ]
        )


def run_sync(
    spark: SparkSession, fuel_dir: str, type_dir: str, output_dir: str
) -> DataFrame:
    """Sync workbooks added, modified or deleted since the last run, and republish the estimate.

    Only changed files are read, and only the affected years are recomputed. Returns the estimate.
    """
    ledger = StoredTable(
        spark, f"{output_dir}/synced_ledger", _LEDGER_SCHEMA, SINGLE_PARTITION
    )
    estimate = StoredTable(spark, f"{output_dir}/synced_estimate", ESTIMATE_SCHEMA)
    fuel_stage, type_stage = stages = (
        _open_stage(
            spark, "fuel", fuel_dir, output_dir, FUEL.schema, _decode_fuel_rows
        ),
        _open_stage(
            spark, "type", type_dir, output_dir, TYPE_TOTALS_SCHEMA, _decode_type_rows
        ),
    )
    with scratch_scope():
        current_versions = _list_file_versions(spark, fuel_stage).union(
            _list_file_versions(spark, type_stage)
        )
        loaded_versions = ledger.read().select(
            *_FILE_KEY, *aliased_exprs(loaded="version", known="true")
        )
        files = with_columns(
            current_versions.join(loaded_versions, _FILE_KEY, "full"),
            same="coalesce(version = loaded, false)",
        )
        changed_files = with_columns(
            files.filter("NOT same"), ano=extract_year("file_name")
        )
        changes = materialize_with_metrics(
            changed_files,
            years=COLLECT_YEAR_PARTITIONS,
            **{s.tally: s.summary() for s in stages},
        )
        if changes.rows or not estimate.exists():
            ledger.replace(with_columns(files, version="IF(same, version, NULL)"))
            for stage in stages:
                stage.update(changes)
                report_rejected_files(
                    stage.table.read(), output_dir, f"synced_{stage.tally}"
                )
            years = changes.metrics["years"]
            estimate.replace(
                estimate_fleet(fuel_stage.of_years(years), type_stage.of_years(years)),
                years,
            )
            write_csv_file(
                estimate.read(), output_dir, ESTIMATE_NAME, order=ESTIMATE_KEY
            )
            ledger.replace(current_versions)
    return estimate.read()


def _open_stage(
    spark: SparkSession,
    source: str,
    input_dir: str,
    output_dir: str,
    schema: str,
    decode: Callable,
) -> _SyncStage:
    folder = Folder.listed(spark, input_dir)
    partitions_per_year = min(
        len(folder.listing) // FILES_PER_PARTITION + 1, _MAX_PARTITIONS_PER_YEAR
    )
    partition_expr = f"int({YEAR_PARTITION_EXPR} * {_MAX_PARTITIONS_PER_YEAR} + pmod(xxhash64(file_name), {partitions_per_year}))"
    stage_schema = f"{schema}, file_name string, problem string"
    table = StoredTable(
        spark, f"{output_dir}/synced_{source}", stage_schema, partition_expr
    )
    return _SyncStage(source, folder, table.as_committed(), decode)


def _list_file_versions(spark: SparkSession, stage: _SyncStage) -> DataFrame:
    columns = aliased_exprs(
        tally=literal(stage.tally),
        file_name="file_name",
        version="struct(size, modified_ns)",
    )
    return stage.folder.entries(spark).select(*columns)


def _decode_fuel_rows(files: DataFrame) -> DataFrame:
    """Return all fuel records, plus one row with the `problem` of each rejected file."""
    return decode_workbooks(files, FUEL_SHEET_LAYOUT).filter(
        "sheet_row IS NOT NULL OR problem IS NOT NULL"
    )


def _decode_type_rows(files: DataFrame) -> DataFrame:
    """Return each file's type totals, or a single row with its `problem` if it has no totals."""
    by_file = aggregate_types_by_file(files)
    return by_file.selectExpr("file_name", "problem", "ano", "inline_outer(totals)")
