"""Archive web pages as seekable WARC bundles, and read any record back with a single seek.

An archive is a directory containing `bundles/*.warc.zst` and the Parquet table `index`, which maps
each record ID to its bundle, frame and offset within the frame. Spark commits the index last and
readers only use the index, so orphaned files from failed tasks are never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.llm.batches import (
    BATCH_BYTES,
    arrow_schema,
    to_record_batch,
    split_batches,
)
from fleetmix.llm.seekable import SeekableReader, SeekableWriter
from fleetmix.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.partitioning import repartition_by_keys
from fleetmix.sources.paths import SharedPath, resolve_arrow_path

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive stored in `folder`, which must be accessible to the executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        frame_bytes: int = 2**18,
        bundle_bytes: int = 2**30,
        captured_at: datetime | None = None,
    ) -> None:
        """Write one record per (`page_id`, `url`, `html`) row. The archive must not already exist.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the
        largest `page_id` is stored and the others become revisit records. A null `html` is written
        as an empty payload. A null `url` or `page_id` is omitted from the header, and a page
        without an ID is always stored in full. Whitespace and control characters in `url` are
        percent-encoded. Duplicate rows are written again with the same record ID. Each task rolls
        over to a new bundle after `bundle_bytes`.
        """
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        bundles_uri = self._bundles()
        schema = arrow_schema(INDEX_SCHEMA)

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = _iter_rows(split_batches(batches, "payload", BATCH_BYTES))
            records = (
                (page_id, *format_record(page_id, url, payload, original_page_id, date))
                for page_id, url, payload, original_page_id in rows
            )
            for first_record in records:
                remaining = chain([first_record], records)
                entries = _write_bundle(
                    remaining, bundles_uri, frame_bytes, bundle_bytes
                )
                for _, frame_entries in groupby(
                    entries, itemgetter(schema.names.index("frame"))
                ):
                    yield to_record_batch(list(zip(*frame_entries)), schema)

        index = _with_revisits(pages, min_revisit_bytes).mapInArrow(
            write_bundles, INDEX_SCHEMA
        )
        index.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Return the index table of record locations."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or those whose `record_id` is in `record_ids`, skipping other frames."""
        bundles_uri = self._bundles()
        schema = arrow_schema(RECORD_SCHEMA)

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, path = resolve_arrow_path(bundles_uri)
            for bundle, bundle_entries in groupby(_iter_rows(batches), itemgetter(0)):
                with fs.open_input_file(f"{path}/{bundle}") as file:
                    reader = SeekableReader(file)
                    for frame_index, frame_entries in groupby(
                        bundle_entries, itemgetter(1)
                    ):
                        frame = reader.frame(frame_index)
                        records = [
                            parse_record(frame[offset : offset + length])
                            for _, _, offset, length in frame_entries
                        ]
                        yield to_record_batch(list(zip(*records)), schema)

        index = self.index()
        if record_ids is not None:
            index = lookup_join(
                index, record_ids.select("record_id").distinct(), ["record_id"], "semi"
            )
        partitioned = repartition_by_keys(
            with_columns(index, run=f"frame DIV {_FRAMES_PER_READ}"), "bundle", "run"
        )
        locations = partitioned.select("bundle", "frame", "offset", "length")
        return locations.sortWithinPartitions("bundle", "frame").mapInArrow(
            read_frames, RECORD_SCHEMA
        )

    def _bundles(self) -> str:
        return SharedPath(self.spark, f"{self.folder}/bundles").qualified()


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with `payload` and `revisits`, the ID of the page they duplicate, if any."""
    payloads = pages.select(
        *aliased_exprs(
            page_id="bigint(page_id)", url="url", payload="binary(coalesce(html, ''))"
        )
    )
    hashed = with_columns(payloads, content="unhex(sha2(payload, 256))")
    large_by_hash = hashed.filter(f"length(payload) >= {min_revisit_bytes}").groupBy(
        "content"
    )
    id_ranges = large_by_hash.agg(
        *aliased_exprs(stored="max(page_id)", smallest="min(page_id)")
    )
    joined = lookup_join(
        hashed, id_ranges.filter("smallest < stored").drop("smallest"), ["content"]
    )
    return joined.select(
        *payloads.columns, *aliased_exprs(revisits="IF(page_id < stored, stored, NULL)")
    )


def _write_bundle(
    records: Iterator[tuple], bundles_uri: str, frame_bytes: int, bundle_bytes: int
) -> Iterator[tuple]:
    """Write one bundle and yield its index rows. The file has a temporary name until complete."""
    fs, path = resolve_arrow_path(bundles_uri)
    fs.create_dir(path)
    bundle = f"{uuid.uuid4().hex}.warc.zst"
    with fs.open_output_stream(f"{path}/{bundle}.open", compression=None) as file:
        writer = SeekableWriter(file, frame_bytes)
        for page_id, record_id, record in records:
            yield record_id, page_id, bundle, *writer.add(record), len(record)
            if file.tell() >= bundle_bytes:
                break
        writer.finish()
    fs.move(f"{path}/{bundle}.open", f"{path}/{bundle}")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
