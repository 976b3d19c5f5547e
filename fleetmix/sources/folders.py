"""Read folders into DataFrames of `file_name` and `content`, and write them back as files.

Spark's file sources skip or misinterpret some file names, so folders are listed on the driver and
tasks open each file by its exact name. Every file is included, regardless of name or size.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fleetmix.operators.partitioning import get_shuffle_partitions
from fleetmix.sources.paths import SharedPath, resolve_arrow_path, create_scratch_folder

FILES_SCHEMA = "file_name string, content binary"
_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "modified_ns": pa.int64()}
)
_FILES_PER_TASK = 16
_BATCH_BYTES = 2**19

FileReader = Callable[[str, pa.NativeFile], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Folder:
    """A snapshot of a folder's non-recursive file listing."""

    location: str
    listing: pa.Table

    @classmethod
    def listed(cls, spark: SparkSession, path: str) -> "Folder":
        """List a folder, resolving its path using the Spark configuration."""
        return cls.listed_at(SharedPath(spark, path).qualified())

    @classmethod
    def listed_at(cls, location: str) -> "Folder":
        """List a folder by its fully qualified path."""
        filesystem, path = resolve_arrow_path(location)
        files = [
            entry
            for entry in filesystem.get_file_info(fs.FileSelector(path))
            if entry.is_file
        ]
        columns = [
            [getattr(f, attr) for f in files]
            for attr in ("base_name", "size", "mtime_ns")
        ]
        return cls(
            location, pa.table(columns, schema=_LISTING_SCHEMA).sort_by("file_name")
        )

    def fingerprint(self) -> str:
        """Return a hash of the listing that changes when a file is added, modified or deleted."""
        digest = hashlib.sha256()
        for batch in self.listing.to_batches(10_000):
            digest.update(repr(batch.to_pydict()).encode())
        return digest.hexdigest()

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return each file's `file_name`, `size` and `modified_ns` without opening any files."""
        return spark.createDataFrame(self.listing)

    def files(self, spark: SparkSession) -> DataFrame:
        """Return each file's `file_name` and `content`."""
        return fetch_files(self.entries(spark), self.location, len(self.listing))


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `file_name` and `content` of every file in a folder, non-recursively."""
    return Folder.listed(spark, folder).files(spark)


def fetch_files(
    file_names: DataFrame, folder: str, num_files: int | None = None
) -> DataFrame:
    """Read only the files in `file_names`. Pass `num_files` to use fewer tasks for small inputs."""

    def read_content(file_name: str, file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"file_name": [file_name], "content": [file.read()]})

    max_tasks = None if num_files is None else num_files // _FILES_PER_TASK + 1
    return read_files(file_names, folder, read_content, FILES_SCHEMA, max_tasks)


def read_files(
    file_names: DataFrame,
    folder: str,
    reader: FileReader,
    schema: str,
    max_tasks: int | None = None,
) -> DataFrame:
    """Apply `reader` to each file in `folder` listed in the `file_name` column of `file_names`."""
    location = SharedPath(file_names.sparkSession, folder).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_arrow_path(location)
        for batch in batches:
            for file_name in batch["file_name"].to_pylist():
                with filesystem.open_input_file(f"{path}/{file_name}") as file:
                    yield from reader(file_name, file)

    # File names are tiny, so set the partition count explicitly to stop AQE coalescing by size.
    num_partitions = get_shuffle_partitions(file_names.sparkSession)
    repartitioned = file_names.select("file_name").repartition(
        min(num_partitions, max_tasks or num_partitions), "file_name"
    )
    return repartitioned.mapInArrow(
        lambda batches: coalesce_batches(read_partition(batches)), schema
    )


def unpack_files(files: DataFrame, folder: str | None = None) -> str:
    """Write each (`file_name`, `content`) row as a file in `folder` or a new scratch folder.

    Task retries are idempotent: they write the same bytes to the same paths.
    """
    spark = files.sparkSession
    location = SharedPath(
        spark, folder or create_scratch_folder(spark, "files")
    ).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_arrow_path(location)
        for name, content in iter_files(batches):
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"{name!r} is not the base name of a file")
            with filesystem.open_output_stream(
                f"{path}/{name}", compression=None
            ) as file:
                file.write(content)
            yield pa.record_batch({"file_name": [name]})

    filesystem, path = resolve_arrow_path(location)
    filesystem.create_dir(path)
    written = files.select("file_name", "content").mapInArrow(
        write_partition, "file_name string"
    )
    written.write.format("noop").mode("append").save()
    return location


def iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the name and content of each file in a task's record batches."""
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            yield name.as_py(), content.as_py()


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small record batches to amortize the fixed cost of passing each one to Spark."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        batch_bytes = batch.get_total_buffer_size()
        if buffered and (
            buffered_bytes + batch_bytes > _BATCH_BYTES
            or batch.schema != buffered[0].schema
        ):
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(batch)
        buffered_bytes += batch_bytes
    if buffered:
        yield pa.concat_batches(buffered)
