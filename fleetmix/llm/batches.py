"""Helpers for running NumPy code over a DataFrame in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmix.llm.arrays import change_mask

BATCH_BYTES = 2**19
_BYTES_PER_ROW = 64

Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    size_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map batches with about `batch_bytes` of `size_col` data to output columns using `func`."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size_col, batch_bytes):
            yield to_record_batch(func(batch), output_schema)

    return df.mapInArrow(process_partition, schema)


def add_batch_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_ddl: str,
    input_col: str = "text",
    keep: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Select `keep` (all by default) and append the columns `func` computes from `input_col`."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_cols = columns_except(
        df.columns if keep is None else keep, added_schema.names
    )
    input_df = df.select(
        col(input_col).alias("source"), pack_struct(passthrough_cols).alias("kept")
    )
    schema = StructType([input_df.schema["kept"], *added_schema])
    result_df = map_batches(
        input_df,
        lambda b: [b["kept"], *func(b["source"])],
        schema,
        "source",
        batch_bytes,
    )
    return result_df.select(
        *unpack_struct("kept", passthrough_cols), *added_schema.names
    )


def columns_except(columns: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the columns that are not in `excluded`, comparing names case-insensitively."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in columns if name.lower() not in excluded_lower]


def pack_struct(columns: Sequence[str]) -> Column:
    """Pack columns into a struct so their names cannot collide with an operator's own columns."""
    fields = [col(f"`{name.replace('`', '``')}`") for name in columns] or [lit(0)]
    return struct(*(field.alias(f"_{i}") for i, field in enumerate(fields)))


def unpack_struct(struct_col: str, columns: Sequence[str]) -> list[Column]:
    """Restore the columns that `pack_struct` stored in `struct_col`."""
    return [col(f"{struct_col}._{i}").alias(name) for i, name in enumerate(columns)]


def split_batches(
    batches: Iterable[pa.RecordBatch], size_col: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `batch_bytes` in `size_col`, not counting each slice's last row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[size_col]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        byte_offsets = np.cumsum(row_sizes, dtype=np.int64) - row_sizes
        slice_starts = np.flatnonzero(change_mask(byte_offsets // batch_bytes)).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to Arrow. This needs a SparkSession, so call it on the driver."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
