"""Read and write the CSV format that the fleet tables are published in.

Files are comma-separated UTF-8 with a header. Nulls are written as `NA`. Numbers never use
scientific notation, and whole numbers have no decimal point. Strings are quoted only if they
contain a comma, a double quote or a line break.
"""

from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import asc_nulls_last

from fleetmix.functions.counts import format_plain_decimal
from fleetmix.functions.sql import with_columns, aliased_exprs, listed
from fleetmix.sources.folders import Folder, read_files
from fleetmix.sources.paths import (
    SharedPath,
    resolve_output_folder,
    create_scratch_folder,
    scratch_scope,
)
from fleetmix.sources.stages import MAX_CONCURRENT_YEARS, years_at_once

RECORDS_PER_FILE = 5_000_000
FEWEST_RECORDS_PER_FILE = 1_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": "NA",
    "emptyValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a first field that starts with the comment character, so use a character
    # that requires quoting anyway.
    "comment": '"',
}
_BUFFER_BYTES = 2**22


def write_csv_parts(
    df: DataFrame,
    output_dir: str,
    name: str,
    columns: Sequence[str],
    order: Sequence[str],
    *,
    sorted_within_years: bool = False,
) -> str:
    """Write a table of any size as part files in `<name>_csv`, overwriting any previous output.

    Every file has a header. Read in file name order, the rows are sorted by `order` with nulls
    last. The trailing sort columns should have high cardinality, so that a single year can be
    split across many tasks.

    Set `sorted_within_years` if `order` starts with the year and each year's rows are already
    sorted. This skips the shuffle, unless doing so would produce too many files or tiny ones.
    """
    folder = resolve_output_folder(df.sparkSession, output_dir, f"{name}_csv")
    if sorted_within_years and (rank_expr := _year_rank_expr(df, order[0])):
        _write_by_year(df.select(*columns, *aliased_exprs(year=rank_expr)), folder)
    else:
        _build_part_file_writer(
            df.orderBy(*map(asc_nulls_last, order)).select(*columns)
        ).csv(folder)
    return folder


def write_csv_file(
    df: DataFrame, output_dir: str, name: str, order: Sequence[str]
) -> str:
    """Write a table to the single file `<name>.csv`, sorted by `order` with nulls last.

    A single task writes the file, so use this for state-level tables, whose size does not grow
    with the input.
    """
    spark = df.sparkSession
    with scratch_scope():
        temp_dir = f"{create_scratch_folder(spark, 'csv')}/parts"
        _build_single_file_writer(df.repartition(1), order).csv(temp_dir)
        return _publish_part_file(spark, temp_dir, f"{output_dir}/{name}.csv")


def write_csv_files(
    df: DataFrame, output_dir: str, name_expr: str, order: Sequence[str]
) -> None:
    """Like `write_csv_file`, but write one file per value of `name_expr`, in a single job."""
    spark = df.sparkSession
    with scratch_scope():
        temp_dir = f"{create_scratch_folder(spark, 'csv')}/parts"
        partitioned = with_columns(df, csv_file=name_expr).repartition("csv_file")
        _build_single_file_writer(partitioned, order, "csv_file").partitionBy(
            "csv_file"
        ).csv(temp_dir)
        for entry in SharedPath(spark, temp_dir).names():
            if file_stem := entry.partition("csv_file=")[2]:
                _publish_part_file(
                    spark, f"{temp_dir}/{entry}", f"{output_dir}/{file_stem}.csv"
                )


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records written by `write_csv_parts` into a `record` column, without headers."""

    def read_records(file_name: str, file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
        for batch_index, records in enumerate(split_records(file)):
            yield pa.record_batch({"record": records if batch_index else records[1:]})

    part_files = (
        Folder.listed(spark, folder)
        .entries(spark)
        .filter("file_name LIKE 'part-%.csv'")
    )
    return read_files(part_files, folder, read_records, "record string")


def split_records(
    file: BinaryIO, buffer_bytes: int = _BUFFER_BYTES
) -> Iterator[pa.Array]:
    """Yield a file's records one buffer at a time, splitting on newlines outside quotes."""
    remainder = b""
    while chunk := file.read(buffer_bytes):
        data = np.frombuffer(remainder + chunk, np.uint8)
        quotes, newlines = (np.flatnonzero(data == ord(char)) for char in '"\n')
        record_ends = newlines[np.searchsorted(quotes, newlines) % 2 == 0]
        remainder = data[record_ends.max(initial=-1) + 1 :].tobytes()
        if len(record_ends):
            offsets = np.append(0, record_ends - np.arange(len(record_ends))).astype(
                np.int32
            )
            buffers = pa.py_buffer(offsets), pa.py_buffer(np.delete(data, record_ends))
            yield pa.StringArray.from_buffers(len(record_ends), *buffers)


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 CSV as string columns, preserving its header names, including duplicates."""
    dialect = {"multiLine": True, "escape": '"', "encoding": "UTF-8"}
    headers = spark.read.csv(str(path), **dialect).first() or []
    schema = ", ".join(f"column_{index} string" for index in range(len(headers)))
    df = spark.read.csv(str(path), schema or None, header=True, **dialect)
    return df.toDF(*(header or "" for header in headers))


def read_any_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as CSV if its name ends in `csv`, otherwise as Parquet."""
    is_csv = str(path).rstrip("/").lower().endswith("csv")
    return read_csv_table(spark, path) if is_csv else spark.read.parquet(str(path))


def _year_rank_expr(df: DataFrame, year_col: str) -> str | None:
    """Build a SQL expression for the rank of a row's year, with nulls last.

    Return None if `df` is empty, or if one file per year and task would produce too many files
    or tiny ones.
    """
    rows_per_file = (
        with_columns(df, task="spark_partition_id()").groupBy(year_col, "task").count()
    )
    year_stats = rows_per_file.groupBy(year_col).agg(
        *aliased_exprs(files="count(*)", records="sum(count)")
    )
    # Hex-encode the year, because invalid UTF-8 would be altered when collected to Python.
    encoded = with_columns(year_stats, encoded=f"hex({year_col})")
    years = (
        encoded.orderBy(asc_nulls_last(year_col))
        .drop(year_col)
        .take(MAX_CONCURRENT_YEARS + 1)
    )
    if not 0 < len(years) <= MAX_CONCURRENT_YEARS:
        return None
    if sum(y.records for y in years) < FEWEST_RECORDS_PER_FILE * sum(
        y.files for y in years
    ):
        return None
    year_literals = listed(
        f"string(X'{y.encoded}')" for y in years if y.encoded is not None
    )
    return f"coalesce(array_position(array({year_literals}), {year_col}), {len(years)})"


def _write_by_year(df: DataFrame, folder: str) -> None:
    """Write one file per task and `year` rank, then rename the files to sort by rank and task."""
    spark = df.sparkSession
    writer = (
        _build_part_file_writer(df)
        .partitionBy("year")
        .option("partitionOverwriteMode", "static")
    )
    with years_at_once(spark):
        # Defer the _SUCCESS marker: the output is incomplete until the files have been renamed.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).csv(
            folder
        )
    for entry in SharedPath(spark, folder).names():
        if rank := entry.partition("year=")[2]:
            partition_dir = SharedPath(spark, f"{folder}/{entry}")
            for part_file in partition_dir.names():
                target = (
                    f"{folder}/part-{int(rank):05}-{part_file.removeprefix('part-')}"
                )
                SharedPath(spark, f"{folder}/{entry}/{part_file}").move_to(target)
            partition_dir.remove_emptied()
    SharedPath(spark, f"{folder}/_SUCCESS").write_text("")


def _build_part_file_writer(df: DataFrame) -> DataFrameWriter:
    writer = _format_numbers(df).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    return writer.mode("overwrite")


def _build_single_file_writer(
    df: DataFrame, order: Sequence[str], *partition_cols: str
) -> DataFrameWriter:
    sorted_df = df.sortWithinPartitions(*partition_cols, *map(asc_nulls_last, order))
    return _format_numbers(sorted_df).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=0, compression="none"
    )


def _publish_part_file(spark: SparkSession, folder: str, target: str) -> str:
    (part_file,) = (
        entry for entry in SharedPath(spark, folder).names() if entry.endswith(".csv")
    )
    SharedPath(spark, f"{folder}/{part_file}").copy_to(target)
    return target


def _format_numbers(df: DataFrame) -> DataFrame:
    format_exprs = {
        name: format_plain_decimal(name)
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return with_columns(df, **format_exprs)
