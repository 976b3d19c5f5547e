"""Command-line interface. Each command function's parameters after `spark` become CLI arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from fleetmix import queries
from fleetmix.operators.lineage import materialize
from fleetmix.plans.estimate.editions import run_refresh
from fleetmix.plans.estimate.jobs import run_estimate, run_estimate_with_factors
from fleetmix.plans.ingest.exports import publish_fuel_records, save_combined_stage
from fleetmix.plans.ingest.harmonize import run_export_ingest
from fleetmix.plans.ingest.jobs import (
    run_from_workbooks,
    run_fuel_ingest,
    run_type_ingest,
)
from fleetmix.plans.ingest.ledger import (
    run_incremental_ingest,
    run_incremental_type_ingest,
)
from fleetmix.plans.ingest.sync import run_sync
from fleetmix.plans.ingest.validation import validate_folders
from fleetmix.plans.quality.cleaning import run_cleaning
from fleetmix.plans.revisions.merge import run_merge
from fleetmix.plans.revisions.releases import run_releases
from fleetmix.session import build_session
from fleetmix.sources.csv import write_csv_parts
from fleetmix.sources.paths import resolve_output_folder
from fleetmix.sources.tables import FUEL, REVISIONS, TYPES
from fleetmix.streaming import revised_totals, revisions, tallies
from fleetmix.streaming.runner import read_table_stream


def run_query(spark: SparkSession, name: str, data_dir: str, output_dir: str) -> None:
    """Run a named query on a data folder and write its result as Parquet."""
    result_df = getattr(queries, name)(spark, data_dir)
    result_df.write.parquet(
        resolve_output_folder(spark, output_dir, f"{name}.parquet"), mode="overwrite"
    )


def run_validation(
    spark: SparkSession, fuel_dir: str, type_dir: str, output_dir: str
) -> None:
    """Validate both workbook folders and write each file's status as CSV."""
    status_df = materialize(validate_folders(spark, fuel_dir, type_dir))
    write_csv_parts(
        status_df,
        output_dir,
        "workbook_checks",
        status_df.columns,
        ["tally", "file_name"],
    )


def run_staging(
    spark: SparkSession, fuel_path: str, type_path: str, output_dir: str
) -> None:
    """Write the fuel and type tables to one staging dataset, partitioned by year."""
    save_combined_stage(
        FUEL.load(spark, fuel_path), TYPES.load(spark, type_path), output_dir
    )


def run_export(spark: SparkSession, fuel_path: str, output_dir: str) -> None:
    """Export the full fuel table as CSV."""
    publish_fuel_records(FUEL.load(spark, fuel_path), output_dir)


def watch_fuel(
    spark: SparkSession, fuel_path: str, output_dir: str, interval: str | None = None
) -> None:
    """Update the per-state fuel totals as fuel records arrive."""
    tallies.start_fuel_totals(
        read_table_stream(spark, FUEL, fuel_path), output_dir, interval
    ).result()


def watch_type_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None = None
) -> None:
    """Update the per-state type totals as type workbooks arrive."""
    tallies.start_type_totals(spark, input_dir, output_dir, interval).result()


def watch_estimate(
    spark: SparkSession,
    fuel_path: str,
    type_path: str,
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Update the estimate as fuel and type records arrive."""
    fuel_df = read_table_stream(spark, FUEL, fuel_path)
    types_df = read_table_stream(spark, TYPES, type_path)
    tallies.start_estimate(fuel_df, types_df, output_dir, interval).result()


def watch_revised_totals(
    spark: SparkSession,
    feed_path: str,
    fuel_path: str,
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Update the per-state fuel totals as revisions arrive."""
    feed_df = read_table_stream(spark, REVISIONS, feed_path)
    fuel_df = FUEL.load(spark, fuel_path)
    revised_totals.start_revised_totals(feed_df, fuel_df, output_dir, interval).result()


def watch_alerts(
    spark: SparkSession,
    feed_path: str,
    fuel_path: str,
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Write an alert for each incoming revision that significantly changes a published count."""
    feed_df = read_table_stream(spark, REVISIONS, feed_path)
    fuel_df = FUEL.load(spark, fuel_path)
    revisions.start_alerts(feed_df, fuel_df, output_dir, interval).result()


def watch_activity(
    spark: SparkSession, feed_path: str, output_dir: str, interval: str | None = None
) -> None:
    """Count incoming revisions per day and state."""
    feed_df = read_table_stream(spark, REVISIONS, feed_path)
    revisions.start_activity(feed_df, output_dir, interval).result()


def watch_bursts(
    spark: SparkSession, feed_path: str, output_dir: str, interval: str | None = None
) -> None:
    """Group each municipality's incoming revisions into bursts."""
    feed_df = read_table_stream(spark, REVISIONS, feed_path)
    revisions.start_bursts(feed_df, output_dir, interval).result()


COMMANDS = {
    "validate": run_validation,
    "ingest-fuel": run_fuel_ingest,
    "ingest-types": run_type_ingest,
    "ingest-new-fuel": run_incremental_ingest,
    "ingest-new-types": run_incremental_type_ingest,
    "ingest-type-export": run_export_ingest,
    "clean": run_cleaning,
    "estimate": run_estimate,
    "estimate-with-factors": run_estimate_with_factors,
    "from-workbooks": run_from_workbooks,
    "sync": run_sync,
    "release": run_releases,
    "refresh": run_refresh,
    "merge-revisions": run_merge,
    "stage": run_staging,
    "export-fuel": run_export,
    "query": run_query,
    "watch-fuel": watch_fuel,
    "watch-type-workbooks": watch_type_workbooks,
    "watch-estimate": watch_estimate,
    "watch-revised-totals": watch_revised_totals,
    "watch-alerts": watch_alerts,
    "watch-activity": watch_activity,
    "watch-bursts": watch_bursts,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each entry in `COMMANDS` plus `list`."""
    parser = argparse.ArgumentParser(
        "fleetmix", description="Estimate a fleet by type and fuel."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_help_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            if parameter == "interval":
                subparser.add_argument(
                    "--interval", help="keep running, e.g. every '5 minutes'"
                )
            elif parameter == "name":
                subparser.add_argument("name", choices=queries.__all__, metavar="name")
            else:
                subparser.add_argument(parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for name in queries.__all__:
            print(f"{name:32} {_get_help_summary(getattr(queries, name))}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    COMMANDS[command](build_session(f"fleetmix {command}"), **args)


def _get_help_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
