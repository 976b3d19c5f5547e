"""Parse vehicle count records from Excel workbooks.

Workbooks are not splittable, so files are the unit of parallelism. Python tasks only unzip a file
and select its columns; Spark parses years and numbers and aggregates. Bad files never fail a job.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmix.functions.calendar import extract_year
from fleetmix.functions.counts import parse_number
from fleetmix.functions.sql import with_columns
from fleetmix.functions.text import normalise_headers
from fleetmix.sources.folders import coalesce_batches, iter_files
from fleetmix.sources.xlsx import Sheet, parse_first_sheet

HEADER_ROW = 1
_FILE_METADATA_SCHEMA = (
    "file_name string, digest string, problem string, lines bigint, "
    "headers array<struct<header string, normalised string, role string>>"
)


@dataclass(frozen=True)
class SheetLayout:
    """The expected columns of a sheet type, and the name of its count column.

    `role_of` maps a normalised header to a column name. If it is omitted, columns are matched by
    position.
    """

    columns: tuple[str, ...]
    count: str
    role_of: Callable[[str], str | None] | None = None


def _get_type_header_role(header: str) -> str | None:
    if header == "uf":
        return "uf"
    if header.startswith("qtd"):
        return "qtde"
    return "tipo" if header.startswith("tipo") else None


FUEL_SHEET_LAYOUT = SheetLayout(
    ("uf", "municipio", "combustivel", "quantidade"), count="quantidade"
)
TYPE_SHEET_LAYOUT = SheetLayout(
    ("uf", "qtde", "tipo"), count="qtde", role_of=_get_type_header_role
)


def decode_workbooks(files_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return each workbook's data rows plus one status row, tagged with the year in its file name.

    The status row has a null `sheet_row`, and a non-null `problem` if the file was rejected.
    """
    metadata_fields = {
        "file_name": pa.string(),
        "problem": pa.string(),
        "sheet_row": pa.int64(),
    }
    schema = pa.schema(metadata_fields | dict.fromkeys(layout.columns, pa.string()))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, content in iter_files(batches):
            sheet = parse_first_sheet(content)
            column_indices, error = _locate_columns(sheet, layout)
            yield pa.RecordBatch.from_pylist(
                [{"file_name": file_name, "problem": error}], schema
            )
            if error is None:
                sheet.pop(HEADER_ROW, None)
                data_columns = [
                    [row.get(index) for row in sheet.values()]
                    for index in column_indices
                ]
                metadata_columns = [
                    [file_name] * len(sheet),
                    [None] * len(sheet),
                    list(sheet),
                ]
                yield pa.record_batch(metadata_columns + data_columns, schema=schema)

    columns_ddl = ", ".join(f"{column} string" for column in layout.columns)
    decoded_df = files_df.select("file_name", "content").mapInArrow(
        lambda batches: coalesce_batches(decode_batches(batches)),
        f"file_name string, problem string, sheet_row bigint, {columns_ddl}",
    )
    return with_columns(
        decoded_df,
        **{layout.count: parse_number(layout.count)},
        ano=extract_year("file_name"),
    )


def select_data_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the data rows of `decode_workbooks` output, dropping the per-file status rows."""
    return decoded_df.where("sheet_row IS NOT NULL").drop("problem")


def describe_workbooks(files_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return per-file metadata: `ano`, SHA-256 `digest`, `problem`, `lines` count and `headers`."""
    schema = to_arrow_schema(StructType.fromDDL(_FILE_METADATA_SCHEMA))

    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, content in iter_files(batches):
            sheet = parse_first_sheet(content)
            _, error = _locate_columns(sheet, layout)
            headers = list((sheet or {}).pop(HEADER_ROW, {}).values())
            normalised_headers = normalise_headers(headers)
            roles = [
                layout.role_of and layout.role_of(header)
                for header in normalised_headers
            ]
            row_count = None if sheet is None else len(sheet)
            digest = hashlib.sha256(content).hexdigest()
            metadata = (
                file_name,
                digest,
                error,
                row_count,
                list(zip(headers, normalised_headers, roles)),
            )
            yield pa.record_batch([[value] for value in metadata], schema=schema)

    metadata_df = files_df.select("file_name", "content").mapInArrow(
        extract_metadata, _FILE_METADATA_SCHEMA
    )
    return with_columns(metadata_df, ano=extract_year("file_name"))


def _locate_columns(
    sheet: Sheet | None, layout: SheetLayout
) -> tuple[list[int], str | None]:
    """Return the indices of the layout's columns, and an error code if the sheet is unusable."""
    if sheet is None:
        return [], "unreadable"
    if layout.role_of is None:
        return list(range(len(layout.columns))), None
    header = sheet.get(HEADER_ROW, {})
    roles = dict(zip(header, map(layout.role_of, normalise_headers(header.values()))))
    matches = [
        [index for index, role in roles.items() if role == column]
        for column in layout.columns
    ]
    if not all(matches):
        return [], "missing_header"
    if any(len(indices) > 1 for indices in matches):
        return [], "ambiguous_header"
    return [index for (index,) in matches], None
