"""Ingest jobs for both workbook folders, and the end-to-end pipeline that publishes the estimate."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import strict_sum
from fleetmix.functions.sql import aliased_exprs
from fleetmix.operators.lineage import materialize
from fleetmix.plans.estimate.jobs import publish_estimate
from fleetmix.plans.estimate.steps import compute_type_totals
from fleetmix.plans.ingest.rejects import report_rejected_files
from fleetmix.plans.lines import IS_KEPT_TYPE
from fleetmix.sources.csv import write_csv_file, write_csv_parts
from fleetmix.sources.folders import Folder, fetch_files, scan_folder, unpack_files
from fleetmix.sources.paths import SharedPath, create_scratch_folder, scratch_scope
from fleetmix.sources.stages import load_stage, save_stage
from fleetmix.sources.tables import FUEL, FUEL_WORKBOOKS, TYPE_WORKBOOKS
from fleetmix.sources.workbooks import (
    FUEL_SHEET_LAYOUT,
    TYPE_SHEET_LAYOUT,
    decode_workbooks,
    select_data_rows,
)
from fleetmix.vocabulary import STATE_YEAR_KEY

FUEL_STAGE = "fuel_lines"
TYPE_STAGE = "type_totals"
TYPE_TOTALS_SCHEMA = "ano string, uf string, tipo string, qtde double"


def run_fuel_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load all records from a folder of fuel workbooks into a staging table and CSV.

    Overwrites `fuel_lines`, `fuel_lines_csv` and `fuel_lines_rejected_csv`, and returns the table.
    """
    _stage_fuel(spark, Folder.listed(spark, input_dir), output_dir)
    return load_stage(spark, output_dir, FUEL_STAGE, FUEL.schema)


def run_type_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Aggregate type workbooks by year, state and included type into a staging table and CSV.

    Overwrites `type_totals`, `type_totals.csv` and `type_totals_rejected_csv`, and returns the
    table.
    """
    _stage_types(spark, Folder.listed(spark, input_dir), output_dir)
    return load_stage(spark, output_dir, TYPE_STAGE, TYPE_TOTALS_SCHEMA)


def run_from_workbooks(
    spark: SparkSession, fuel_dir: str, type_dir: str, output_dir: str
) -> DataFrame:
    """Ingest both workbook folders, then estimate the fleet from the staged data and publish it.

    An ingest is skipped if it previously completed and its input folder has not changed since.
    """
    ingest_jobs = (fuel_dir, FUEL_STAGE, _stage_fuel), (
        type_dir,
        TYPE_STAGE,
        _stage_types,
    )
    for input_dir, stage, ingest_fn in ingest_jobs:
        folder = Folder.listed(spark, input_dir)
        if not _is_stage_complete(spark, folder, output_dir, stage):
            ingest_fn(spark, folder, output_dir)
    fuel = load_stage(spark, output_dir, FUEL_STAGE, FUEL.schema)
    types = load_stage(spark, output_dir, TYPE_STAGE, TYPE_TOTALS_SCHEMA)
    return publish_estimate(fuel, types, output_dir)


def harmonize_type_workbooks(files: DataFrame, output_dir: str) -> DataFrame:
    """Every line of the given type workbooks in one schema. Writes `type_lines_rejected_csv`."""
    decoded = materialize(decode_workbooks(files, TYPE_SHEET_LAYOUT))
    report_rejected_files(decoded, output_dir, "type_lines")
    return select_data_rows(decoded).drop("sheet_row")


def aggregate_types_by_file(files: DataFrame) -> DataFrame:
    """Return one row per type workbook with `ano`, any `problem`, and `totals` by state and type."""
    decoded = decode_workbooks(files, TYPE_SHEET_LAYOUT).filter(
        f"sheet_row IS NULL OR {IS_KEPT_TYPE}"
    )
    aggregated = decoded.groupBy("file_name", "problem", *STATE_YEAR_KEY, "tipo").agg(
        *aliased_exprs(qtde=strict_sum("qtde"))
    )
    totals_expr = "collect_list(struct(uf, tipo, qtde)) FILTER (WHERE tipo IS NOT NULL)"
    return aggregated.groupBy("file_name", "ano").agg(
        *aliased_exprs(problem="max(problem)", totals=totals_expr)
    )


def unpack_fuel_workbooks(spark: SparkSession, data_dir: str) -> str:
    """Extract the packed fuel workbooks in `data_dir` to a scratch folder and return its path."""
    return unpack_files(FUEL_WORKBOOKS.read(spark, data_dir))


def unpack_type_workbooks(spark: SparkSession, data_dir: str) -> str:
    """Extract the packed type workbooks in `data_dir` to a scratch folder and return its path."""
    return unpack_files(TYPE_WORKBOOKS.read(spark, data_dir))


def ingest_fuel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fuel workbooks into one typed table, tagging each record with its file's year."""
    return run_fuel_ingest(
        spark,
        unpack_fuel_workbooks(spark, data_dir),
        create_scratch_folder(spark, "ingest"),
    )


def ingest_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the type workbooks and aggregate the included types by year and state."""
    return run_type_ingest(
        spark,
        unpack_type_workbooks(spark, data_dir),
        create_scratch_folder(spark, "ingest"),
    )


def fleet_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both sets of workbooks and publish the estimate in one restartable job."""
    input_dirs = unpack_fuel_workbooks(spark, data_dir), unpack_type_workbooks(
        spark, data_dir
    )
    return run_from_workbooks(
        spark, *input_dirs, create_scratch_folder(spark, "estimate")
    )


def harmonize_type_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the type worksheets to a common schema, regardless of header style and column order."""
    files = scan_folder(spark, unpack_type_workbooks(spark, data_dir))
    return harmonize_type_workbooks(files, create_scratch_folder(spark, "ingest"))


def _stage_fuel(spark: SparkSession, folder: Folder, output_dir: str) -> None:
    """Stage fuel records directly, re-reading only files with no records to get reject reasons."""
    lineage_columns = ["file_name", "sheet_row"]
    with _track_stage_completion(spark, folder, output_dir, FUEL_STAGE):
        decoded = decode_workbooks(folder.files(spark), FUEL_SHEET_LAYOUT)
        save_stage(
            select_data_rows(decoded).select(*FUEL.columns, *lineage_columns),
            output_dir,
            FUEL_STAGE,
        )
        schema = f"{FUEL.schema}, file_name string, sheet_row bigint"
        records = load_stage(spark, output_dir, FUEL_STAGE, schema)
        write_csv_parts(
            records, output_dir, FUEL_STAGE, FUEL.columns, ["ano", *lineage_columns]
        )

        loaded_files = records.select("file_name").distinct()
        files_without_records = folder.entries(spark).join(
            loaded_files, "file_name", "anti"
        )
        reparsed = decode_workbooks(
            fetch_files(files_without_records, folder.location), FUEL_SHEET_LAYOUT
        )
        report_rejected_files(reparsed, output_dir, FUEL_STAGE)


def _stage_types(spark: SparkSession, folder: Folder, output_dir: str) -> None:
    with _track_stage_completion(
        spark, folder, output_dir, TYPE_STAGE
    ), scratch_scope():
        by_file = materialize(aggregate_types_by_file(folder.files(spark)))
        report_rejected_files(by_file, output_dir, TYPE_STAGE)
        save_stage(
            compute_type_totals(by_file.selectExpr("ano", "inline(totals)")),
            output_dir,
            TYPE_STAGE,
        )
        totals = load_stage(spark, output_dir, TYPE_STAGE, TYPE_TOTALS_SCHEMA)
        write_csv_file(totals, output_dir, TYPE_STAGE, order=[*STATE_YEAR_KEY, "tipo"])


@contextmanager
def _track_stage_completion(
    spark: SparkSession, folder: Folder, output_dir: str, stage: str
) -> Iterator[None]:
    """Clear the completion marker during a rebuild, and write the input fingerprint on success."""
    marker = _get_marker_path(spark, output_dir, stage)
    marker.write_text("")
    yield
    marker.write_text(folder.fingerprint())


def _is_stage_complete(
    spark: SparkSession, folder: Folder, output_dir: str, stage: str
) -> bool:
    marker = _get_marker_path(spark, output_dir, stage)
    return (
        marker.exists()
        and SharedPath(spark, f"{output_dir}/{stage}").exists()
        and marker.read_text() == folder.fingerprint()
    )


def _get_marker_path(spark: SparkSession, output_dir: str, stage: str) -> SharedPath:
    return SharedPath(spark, f"{output_dir}/{stage}.complete")
