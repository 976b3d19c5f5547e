"""Pre-load validation checks for the workbook folders."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize
from fleetmix.plans.ingest.jobs import unpack_fuel_workbooks, unpack_type_workbooks
from fleetmix.sources.folders import scan_folder
from fleetmix.sources.workbooks import (
    FUEL_SHEET_LAYOUT,
    TYPE_SHEET_LAYOUT,
    describe_workbooks,
)


def validate_folders(spark: SparkSession, fuel_dir: str, type_dir: str) -> DataFrame:
    """Return each file's `status` and, for byte-identical duplicates, the original in `copy_of`."""
    fuel_files = with_columns(
        describe_workbooks(scan_folder(spark, fuel_dir), FUEL_SHEET_LAYOUT),
        tally="'fuel'",
    )
    type_files = with_columns(
        describe_workbooks(scan_folder(spark, type_dir), TYPE_SHEET_LAYOUT),
        tally="'type'",
    )
    files = materialize(fuel_files.union(type_files).drop("headers"))
    duplicate_groups = (
        files.groupBy("tally", "digest")
        .agg(*aliased_exprs(original="min(file_name)", copies="count(*)"))
        .filter("copies > 1")
    )
    status_expr = """CASE WHEN problem IS NOT NULL THEN problem
        WHEN lines = 0 THEN 'empty' WHEN ano IS NULL THEN 'no_year' ELSE 'ok' END"""
    return lookup_join(files, duplicate_groups, ["tally", "digest"]).select(
        "tally",
        "file_name",
        "ano",
        *aliased_exprs(
            status=status_expr, lines="lines", copy_of="nullif(original, file_name)"
        ),
    )


def summarize_header_variants(files: DataFrame) -> DataFrame:
    """Return each type workbook header with its normalized form, role, file count and year range."""
    headers = describe_workbooks(files, TYPE_SHEET_LAYOUT).selectExpr(
        "ano", "inline(headers)"
    )
    return headers.groupBy("header", "normalised", "role").agg(
        *aliased_exprs(files="count(*)", first_ano="min(ano)", last_ano="max(ano)")
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreadable files, invalid headers, empty sheets, missing years and duplicate files."""
    return validate_folders(
        spark,
        unpack_fuel_workbooks(spark, data_dir),
        unpack_type_workbooks(spark, data_dir),
    )


def type_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how header spellings in the type workbooks have changed over the years."""
    return summarize_header_variants(
        scan_folder(spark, unpack_type_workbooks(spark, data_dir))
    )
