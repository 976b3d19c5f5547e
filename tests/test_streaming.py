"""Check that streaming jobs match batch results across out-of-order micro-batches and restarts."""

import os
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetmix.sources.stored import StoredTable, hash_partition_expr
from fleetmix.sources.tables import FUEL, REVISIONS, TYPES
from fleetmix.streaming import revised_totals, revisions, tallies
from fleetmix.streaming.runner import read_table_stream
from fleetmix.vocabulary import MUNICIPALITY_KEY
from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.faults import stopping_at
from tests.support.tables import START_TIME, frame, write_data_folder, write_rows
from tests.support.workbooks import TYPE_HEADER, make_workbook
from tests.test_ingest import read_csv_rows

JOBS = {
    "stream_fuel_totals": (tallies.start_fuel_totals, [FUEL], []),
    "stream_fleet_estimate": (tallies.start_estimate, [FUEL, TYPES], []),
    "stream_revised_totals": (revised_totals.start_revised_totals, [REVISIONS], [FUEL]),
    "stream_revision_activity": (revisions.start_activity, [REVISIONS], []),
    "stream_revision_alerts": (revisions.start_alerts, [REVISIONS], [FUEL]),
    "stream_revision_bursts": (revisions.start_bursts, [REVISIONS], []),
}


class FileStreamFeeder:
    """Write rows to per-table streaming source directories, one file per micro-batch."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.delivered = Counter()

    def deliver(self, table, rows):
        self.delivered[table] += 1
        write_rows(
            self.root / table.name / f"{self.delivered[table]}.parquet", table, rows
        )

    def watch(self, table):
        return read_table_stream(
            self.spark, table, str(self.root / table.name), files_per_batch=1
        )


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    """Use few shuffle partitions: each opens a state store per batch, which dominates test time."""
    configure("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamFeeder(spark, tmp_path / "inbox")


def test_streaming_estimate_recomputes_only_affected_years_and_propagates_late_null(
    inbox, tmp_path
):
    def run_job():
        job = tallies.start_estimate(
            inbox.watch(FUEL), inbox.watch(TYPES), str(tmp_path / "out")
        )
        return job.result().filter("tipo = 'onibus'").select("ano", "qtde")

    years = ("2019", "2020")
    inbox.deliver(FUEL, [("SUL", "A", "DIESEL", 20, year) for year in years])
    inbox.deliver(
        TYPES,
        [("SUL", "A", t, 5, year) for year in years for t in ("AUTOMOVEL", "ONIBUS")],
    )
    initial_df = run_job()
    assert_same_rows(initial_df, [("2019", 10.0), ("2020", 10.0)])

    inbox.deliver(TYPES, [("NORTE", "B", "MOTONETA", None, "2020")])
    updated_df = run_job()
    assert_same_rows(updated_df, [("2019", 10.0), ("2020", None)])
    assert all(
        "part=2020" in path
        for path in set(initial_df.inputFiles()) ^ set(updated_df.inputFiles())
    )


def test_corrected_outliers_and_nulls_do_not_affect_totals(spark, inbox, tmp_path):
    # The very large count simulates a data entry error.
    fuel_rows = [
        ("A", "DIESEL", 3e21),
        ("B", "DIESEL", 0.1),
        ("A", "ALCOOL", None),
        ("A", "GASOLINA", 4),
    ]
    fuel_df = frame(spark, FUEL.schema, [("SUL", *row, "2020") for row in fuel_rows])

    def run_job():
        revision_stream = inbox.watch(REVISIONS)
        totals_df = revised_totals.start_revised_totals(
            revision_stream, fuel_df, str(tmp_path / "out")
        ).result()
        return {row.combustivel: row.quantidade for row in totals_df.collect()}

    def write_revisions(*changes):
        rows = [
            (n, "SUL", "A", *values, "2020", is_deleted, START_TIME, START_TIME)
            for n, *values, is_deleted in changes
        ]
        inbox.deliver(REVISIONS, rows)

    write_revisions(
        (5, "DIESEL", 3, False), (6, "ALCOOL", 2, False), (7, "GASOLINA", 4, True)
    )
    with stopping_at(StoredTable, "append", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_job()
    assert run_job() == {"Diesel": 3.1, "Álcool": 2}

    write_revisions(
        (1, "GASOLINA", 9, False), (8, "ALCOOL", None, False), (5, "DIESEL", 3, False)
    )
    assert run_job() == {"Diesel": 3.1}


def test_totals_support_full_double_range(spark, inbox, tmp_path):
    counts_by_state = {"A": [1e26], "B": [1e-13], "C": [9e25, 9e25]}
    rows = [
        (uf, "X", "DIESEL", count, "2020")
        for uf, counts in counts_by_state.items()
        for count in counts
    ]
    inbox.deliver(
        REVISIONS,
        [(1, "D", "X", "DIESEL", 1e300, "2020", False, START_TIME, START_TIME)],
    )
    fuel_df = frame(spark, FUEL.schema, rows)
    job = revised_totals.start_revised_totals(
        inbox.watch(REVISIONS), fuel_df, str(tmp_path / "out")
    )
    totals = {row.uf: row.quantidade for row in job.result().collect()}
    assert totals == {"A": 1e26, "B": 1e-13, "C": 1.8e26, "D": 1e300}


@pytest.mark.parametrize(
    "name",
    ["stream_revised_totals", "stream_revision_alerts", "stream_revision_bursts"],
)
def test_later_batches_access_only_affected_partitions(
    spark, inbox, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("fleetmix.sources.stored.ROWS_PER_PART", 10)
    monkeypatch.setattr("fleetmix.sources.stored.MOST_ADDITIONS", 3)
    timestamps = [START_TIME + timedelta(minutes=minute) for minute in (0, 60, 200, 30)]
    revision_rows = [
        (n, "SUL", "7", "DIESEL", 9 * n, "2020", False, ts, ts)
        for n, ts in enumerate(timestamps)
    ]
    fuel_rows = [
        ("SUL", str(municipality), "DIESEL", municipality, "2020")
        for municipality in range(80)
    ]
    folder = write_data_folder(
        tmp_path / "data", {FUEL: fuel_rows, REVISIONS: revision_rows}
    )
    expected, (start_job, _, static_tables) = (
        run_reference_query(name, folder),
        JOBS[name],
    )

    def write_revisions_and_run(rows):
        for row in rows:
            inbox.deliver(REVISIONS, [row])
        static_dfs = [table.read(spark, folder) for table in static_tables]
        return start_job(
            inbox.watch(REVISIONS), *static_dfs, str(tmp_path / "out")
        ).result()

    write_revisions_and_run(revision_rows[:1])
    partition_id_df = frame(spark, FUEL.schema, fuel_rows[7:8]).selectExpr(
        hash_partition_expr(MUNICIPALITY_KEY, len(fuel_rows))
    )
    affected_partitions = {"part=0", f"part={partition_id_df.first()[0]}"}
    unaffected_files = {
        p
        for p in (tmp_path / "out").rglob("*.parquet")
        if p.parent.name not in affected_partitions
    }
    assert len(unaffected_files) >= 7 * len(static_tables)
    # Deliberately corrupt the source rows and other partitions' counts to verify neither is read.
    for path in [
        Path(FUEL.path(folder)),
        *(p for p in unaffected_files if "subtotals" not in p.parts),
    ]:
        path.write_bytes(b"corrupted on purpose")
    assert_same_rows(write_revisions_and_run(revision_rows[1:]), expected)
    assert unaffected_files == {
        p
        for p in (tmp_path / "out").rglob("*.parquet")
        if p.parent.name not in affected_partitions
    }


def test_late_revision_merges_two_bursts_across_month_boundary(inbox, tmp_path):
    def write_revisions_and_run(*minutes):
        timestamps = {
            minute: START_TIME + timedelta(minutes=minute) for minute in minutes
        }
        inbox.deliver(
            REVISIONS,
            [
                (n, "SUL", "A", "X", 1, "2020", False, ts, ts)
                for n, ts in timestamps.items()
            ],
        )
        bursts_df = revisions.start_bursts(
            inbox.watch(REVISIONS), str(tmp_path / "out")
        ).result()
        return sorted(row.revisions for row in bursts_df.collect())

    assert write_revisions_and_run(100, 160, 191) == [1, 1, 1]
    assert write_revisions_and_run(130, 160) == [1, 3]


def test_counts_workbooks_exactly_once_even_if_late_and_reports_invalid_files(
    spark, tmp_path
):
    folder = tmp_path / "types"
    folder.mkdir()
    content = make_workbook(
        [TYPE_HEADER, ("SUL", "A", "ONIBUS", 2), ("SUL", "B", "ONIBUS", 3)]
    )

    def run_job():
        return tallies.start_type_totals(
            spark, str(folder), str(tmp_path / "out")
        ).result()

    (folder / "a 2020.xlsx").write_bytes(content)
    with stopping_at(StoredTable, "replace", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_job()

    (folder / "cut [2020].xlsx").write_bytes(content[:100])
    (folder / "empty 2020.xlsx").touch()
    (folder / "late copy 2020.xlsx").write_bytes(content)
    os.utime(folder / "late copy 2020.xlsx", (1e9, 1e9))
    for name in (
        "_a 2020.xlsx",
        "file _a 2020.xlsx",
        ".2020",
        "2020 10:30",
        "_x=2020._COPYING_",
    ):
        (folder / name).write_bytes(content)
    assert_same_rows(run_job(), [("2020", "SUL", "ONIBUS", 35.0, 7)])
    rejected = read_csv_rows(
        tmp_path / "out" / "live_type_totals" / "files_rejected_csv"
    )
    assert [name for name, _ in rejected] == ["cut [2020].xlsx", "empty 2020.xlsx"]


def test_running_stream_reports_empty_file_on_arrival(spark, tmp_path):
    (tmp_path / "types").mkdir()
    job = tallies.start_type_totals(
        spark, f"{tmp_path}/types", f"{tmp_path}/out", "100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        (tmp_path / "types" / "_empty").touch()
        job.query.processAllAvailable()
        assert read_csv_rows(f"{job.table.folder}/files_rejected_csv") == [
            ["_empty", "unreadable"]
        ]
    finally:
        job.query.stop()


def test_job_with_trigger_interval_keeps_running(inbox, tmp_path):
    inbox.deliver(FUEL, [("SUL", "A", "DIESEL", 2, "2020")])
    job = tallies.start_fuel_totals(
        inbox.watch(FUEL), str(tmp_path / "out"), "100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        inbox.deliver(FUEL, [("SUL", "B", "DIESEL", 3, "2020")])
        job.query.processAllAvailable()
        assert_same_rows(job.table.read(), [("2020", "SUL", "Diesel", 5.0, 2, 0)])
    finally:
        job.query.stop()
