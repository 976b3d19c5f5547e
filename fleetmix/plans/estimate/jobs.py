"""Main job: compute and publish the fleet estimate from the fuel and vehicle type counts."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import parse_number
from fleetmix.functions.sql import with_columns
from fleetmix.operators.lineage import materialize
from fleetmix.plans.estimate.model import estimate_fleet, estimate_with_factors
from fleetmix.sources.csv import read_any_table, write_csv_file
from fleetmix.sources.paths import create_scratch_folder
from fleetmix.sources.tables import FUEL, TYPES
from fleetmix.vocabulary import ESTIMATE_KEY

ESTIMATE_NAME = "fleet_estimate"
ESTIMATE_SCHEMA = "ano string, uf string, tipo string, combustivel string, qtde double"


def publish_estimate(
    fuel_df: DataFrame, types_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write the estimate to `fleet_estimate.csv`, in place of an earlier one, and return it."""
    estimate_df = materialize(estimate_fleet(fuel_df, types_df))
    write_csv_file(estimate_df, output_dir, ESTIMATE_NAME, order=ESTIMATE_KEY)
    return estimate_df


def run_estimate(
    spark: SparkSession, fuel_path: str, type_path: str, output_dir: str
) -> DataFrame:
    """Estimate the fleet from the fuel and type Parquet tables and publish it as CSV."""
    return publish_estimate(
        FUEL.load(spark, fuel_path), TYPES.load(spark, type_path), output_dir
    )


def run_estimate_with_factors(
    spark: SparkSession,
    fuel_path: str,
    type_path: str,
    factors_path: str,
    output_dir: str,
) -> DataFrame:
    """Estimate and publish, overriding the yearly correction factors from a CSV or Parquet table."""
    factor_expr = parse_number("string(fator_correcao_frota)")
    factors_df = with_columns(
        read_any_table(spark, factors_path), fator_correcao_frota=factor_expr
    )
    source_dfs = FUEL.load(spark, fuel_path), TYPES.load(spark, type_path)
    estimate_df = materialize(estimate_with_factors(*source_dfs, factors_df))
    write_csv_file(estimate_df, output_dir, ESTIMATE_NAME, order=ESTIMATE_KEY)
    return estimate_df


def fleet_by_type_and_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vehicle counts by year, state, type and fuel, and publish them as CSV."""
    output_dir = create_scratch_folder(spark, "estimate")
    return run_estimate(spark, FUEL.path(data_dir), TYPES.path(data_dir), output_dir)
