"""Streaming sources, and a runner for streaming queries that maintain a `StoredTable`."""

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fleetmix.sources.paths import SharedPath, scratch_scope
from fleetmix.sources.stored import StoredTable
from fleetmix.sources.tables import Table

# Process backlogs in micro-batches of this size to limit the work lost if the job is interrupted.
BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class RunningJob:
    """A running streaming query, its target table, and the `view` transform applied on read."""

    query: StreamingQuery
    table: StoredTable
    view: Callable[[DataFrame], DataFrame] = lambda df: df

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then return the table with `view` applied."""
        self.query.awaitTermination()
        return self.view(self.table.read())


def read_table_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or a single file, using the table's declared schema."""
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or glob, so express the single file as a glob.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{file_name}}}")
    stream_df = (
        _stream_reader(spark, files_per_batch).schema(table.schema).parquet(str(path))
    )
    return stream_df.select(*table.columns)


def read_data_folder_stream(
    spark: SparkSession, table: Table, data_dir: str
) -> DataFrame:
    """Read `table` from `data_dir` as a stream."""
    return read_table_stream(spark, table, table.path(data_dir))


def deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Deduplicate a revision stream on `revision_id`, however far apart the duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate of an ID to one task, so duplicates
    within an Arrow batch are first dropped map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["revision_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return revisions.mapInArrow(deduplicate_batches, revisions.schema).dropDuplicates(
        ["revision_id"]
    )


def start_table_stream(
    table: StoredTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> RunningJob:
    """Call `process_batch` on each micro-batch. Its last step must commit that batch to `table`.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Without one, it
    processes all available data and terminates.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            with scratch_scope():
                process_batch(batch_df, batch_id)
        else:
            # This replayed batch is already committed, but must still run to update stream state.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch_once)
    )
    return RunningJob(
        writer.start(checkpointLocation=f"{table.folder}/checkpoint"), table
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest, but some arrive years late.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
