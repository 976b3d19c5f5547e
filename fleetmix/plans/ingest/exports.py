"""Export the raw source records as a single typed staging table or as CSV."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import finite_or_null
from fleetmix.functions.sql import with_columns
from fleetmix.sources.csv import read_csv_records, write_csv_parts
from fleetmix.sources.paths import create_scratch_folder
from fleetmix.sources.stages import load_stage, save_stage
from fleetmix.sources.tables import FUEL, read_sources

COMBINED_STAGE = "both_tallies"
COMBINED_STAGE_SCHEMA = (
    "tally string, ano string, uf string, municipio string, "
    "combustivel string, quantidade double, tipo string, qtde double"
)


def save_combined_stage(fuel: DataFrame, types: DataFrame, output_dir: str) -> None:
    """Union both sources into one staging table. Blank counts and empty years become null."""
    records = with_columns(
        fuel, tally="'fuel'", quantidade=finite_or_null("quantidade")
    ).unionByName(
        with_columns(types, tally="'type'", qtde=finite_or_null("qtde")),
        allowMissingColumns=True,
    )
    save_stage(with_columns(records, ano="nullif(ano, '')"), output_dir, COMBINED_STAGE)


def load_combined_stage(
    spark: SparkSession, output_dir: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read the records written by `save_combined_stage`, optionally filtered to `years`."""
    return load_stage(spark, output_dir, COMBINED_STAGE, COMBINED_STAGE_SCHEMA, years)


def publish_fuel_records(fuel: DataFrame, output_dir: str) -> str:
    """Write fuel records to `fuel_tally_csv`, sorted by year and then by source order.

    `fuel` must be read directly from files, so that row IDs are deterministic across task retries.
    """
    with_row_ids = with_columns(fuel, line="monotonically_increasing_id()")
    sort_columns = ["ano", "line"]
    return write_csv_parts(
        with_row_ids,
        output_dir,
        "fuel_tally",
        FUEL.columns,
        sort_columns,
        sorted_within_years=True,
    )


def stage_both_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both sources to one staging table partitioned by year, and read it back."""
    output_dir = create_scratch_folder(spark, "stage")
    save_combined_stage(*read_sources(spark, data_dir), output_dir)
    return load_combined_stage(spark, output_dir)


def export_fuel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full fuel source as CSV and return the records as written to the files."""
    fuel = FUEL.read(spark, data_dir)
    output_dir = create_scratch_folder(spark, "export")
    return read_csv_records(spark, publish_fuel_records(fuel, output_dir))
