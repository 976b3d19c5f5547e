"""Report workbooks that were rejected during ingestion."""

import logging

from pyspark.sql import DataFrame

from fleetmix.operators.lineage import discard, materialize_with_metrics
from fleetmix.sources.csv import write_csv_parts

log = logging.getLogger(__name__)


def report_rejected_files(files: DataFrame, output_dir: str, name: str) -> None:
    """Write each `file_name` that has a `problem` to `<name>_rejected_csv`, and log the count."""
    rejected = materialize_with_metrics(
        files.filter("problem IS NOT NULL").select("file_name", "problem")
    )
    columns = rejected.frame.columns
    report_dir = write_csv_parts(
        rejected.frame, output_dir, f"{name}_rejected", columns, ["file_name"]
    )
    discard(rejected.frame)
    if rejected.rows:
        log.warning("Rejected workbooks: %d, listed in %s", rejected.rows, report_dir)
