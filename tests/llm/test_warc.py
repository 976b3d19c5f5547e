"""Tests that WARC archives round-trip exactly, whether read by frame or as plain Zstandard."""

import io
import random
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException

from fleetmix.llm.seekable import SeekableReader, SeekableWriter
from fleetmix.llm.tables import PAGES
from fleetmix.llm.warc import WarcArchive
from fleetmix.llm.warc_records import format_record, parse_record
from tests.llm.support import prose, make_df, with_conflicting_columns
from tests.support.compare import assert_same_rows

RNG = random.Random(5)
DUPLICATE_TEXT = prose(RNG, 400, "bb")
UNIQUE_ROWS = [
    (n, f"http://example.test/{n}", prose(RNG, 10 * n, "dd")) for n in range(60)
]
EDGE_CASE_ROWS = [
    (60, None, None),
    (60, None, None),
    (61, "", "WARC/1.1\r\n\r\n\x00"),
    (None, "u", DUPLICATE_TEXT),
]
DUPLICATE_ROWS = [
    (n, f"http://example.test/{n}", DUPLICATE_TEXT) for n in range(100, 200)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES.schema, UNIQUE_ROWS + EDGE_CASE_ROWS + DUPLICATE_ROWS)
    )
    archive = WarcArchive(spark, str(tmp_path_factory.mktemp("archive")))
    archive.write(pages_df.repartition(2), frame_bytes=4000, bundle_bytes=20_000)
    return archive


def test_pages_round_trip_and_duplicates_reference_last_page(archive):
    records_df = archive.read()
    stored = [
        (n, url, (html or "").encode())
        for n, url, html in UNIQUE_ROWS + EDGE_CASE_ROWS + DUPLICATE_ROWS[-1:]
    ]
    revisits = [(n, url, None) for n, url, _ in DUPLICATE_ROWS[:-1]]
    assert_same_rows(records_df.select("page_id", "url", "payload"), stored + revisits)
    targets_df = (
        records_df.where("record_type = 'revisit'")
        .select("refers_to_record")
        .distinct()
    )
    assert_same_rows(
        archive.read(targets_df.toDF("record_id")).select("page_id"), [[199]]
    )


def test_bundles_are_valid_zstandard_and_index_locates_every_record(archive):
    index = archive.index().toPandas().sort_values(["frame", "offset"])
    assert (
        index.bundle.nunique() > 2 and index.frame.max() > 2 and index.offset.max() > 0
    )
    for bundle_name, entries in index.groupby("bundle"):
        data = Path(archive.folder, "bundles", bundle_name).read_bytes()
        reader = SeekableReader(io.BytesIO(data))
        records = [
            reader.frame(e.frame)[e.offset :][: e.length] for e in entries.itertuples()
        ]
        assert [parse_record(record).record_id for record in records] == list(
            entries.record_id
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(records)


def test_read_ignores_orphaned_bundle_from_failed_task(archive):
    Path(archive.folder, "bundles", "left.warc.zst").write_bytes(b"made-up remains")
    assert archive.read().count() == len(UNIQUE_ROWS + EDGE_CASE_ROWS + DUPLICATE_ROWS)


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException, match="exists"):
        archive.write(make_df(spark, PAGES.schema, UNIQUE_ROWS))


def test_corrupt_frame_does_not_affect_other_frames():
    file = io.BytesIO()
    writer = SeekableWriter(file, frame_bytes=4)
    assert [writer.add(record) for record in (b"ab", b"cde", b"f")] == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    writer.finish()
    assert file.getvalue().endswith(b"\x02\x00\x00\x00\x00\xb1\xea\x92\x8f")

    # Simulate corruption in the first frame.
    reader = SeekableReader(io.BytesIO(file.getvalue().replace(b"abcde", b"abcdX")))
    assert reader.frame(1) == b"f"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)


def test_url_header_injection_is_escaped_and_corrupt_payload_is_detected():
    _, record = format_record(
        1, "http://a/ b\r\nPage-ID: 2", b"hello", None, "2020-01-01T00:00:00Z"
    )
    assert parse_record(record)[1:4] == (
        "response",
        1,
        "http://a/%20b%0D%0APage-ID:%202",
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"hello", b"jello"))
