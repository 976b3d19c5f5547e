"""Tests for XLSX parsing, CSV export, stages, stored tables and scratch directories."""

import cProfile
import io
import math
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from fleetmix import queries
from fleetmix.operators.lineage import discard, retain_materialized, materialize
from fleetmix.plans.ingest.exports import publish_fuel_records
from fleetmix.sources.csv import split_records
from fleetmix.sources.folders import scan_folder, unpack_files
from fleetmix.sources.paths import SharedPath, create_scratch_folder, scratch_scope
from fleetmix.sources.stages import DEFAULT_YEAR_PARTITION, load_stage, save_stage
from fleetmix.sources.stored import StoredTable
from fleetmix.sources.tables import FUEL, FUEL_WORKBOOKS
from fleetmix.sources.xlsx import parse_first_sheet
from tests.support.compare import as_tuples, assert_same_rows
from tests.support.costs import costs_of_work
from tests.support.faults import SimulatedCrash, stopping_at
from tests.support.tables import frame, read_rows, write_rows
from tests.support.workbooks import make_workbook, make_workbook_from_xml

SCHEMA = "ano string, n bigint"


def test_parses_all_cell_types():
    strings_xml = (
        "<si><r><t>SÃO </t></r><r><rPr/><t>X_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = """<row><c t="s"><v>0</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c>
        <c t="str"><f>A1</f><v> a </v></c><c r="AB1"><v>1.5E3</v></c></row>
        <row r="7"><c r="A7"/></row>
        <row><c r="B8" t="inlineStr"><is><t>\xa0b\t</t></is></c></row>"""
    assert parse_first_sheet(make_workbook_from_xml(rows_xml, strings_xml)) == {
        1: {0: "SÃO X\r", 1: "TRUE", 3: "a", 27: "1.5E3"},
        8: {1: "\xa0b"},
    }


@pytest.mark.parametrize("shared", [False, True])
def test_large_sheet_is_fully_parsed_with_few_python_calls_per_cell(shared):
    rows = [
        ("SUL", f"SÃO {n}", "Ç" * (40_000 if n == 700 else 3), n)
        for n in range(1, 2001)
    ]
    content = make_workbook(rows, shared)
    with cProfile.Profile(builtins=False) as profile:
        sheet = parse_first_sheet(content)
    assert sheet == {row[3]: dict(enumerate(map(str, row))) for row in rows}
    assert sum(entry.callcount for entry in profile.getstats()) < 5 * 4 * len(rows)


def test_corrupt_workbook_returns_none_or_original_data():
    # Corrupt each byte of a synthetic workbook in turn.
    content = make_workbook([("UF", "Qtde"), ("SUL", 3)])
    for offset in range(len(content)):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]
        )
        assert parse_first_sheet(corrupted) in (None, parse_first_sheet(content))
    assert (
        parse_first_sheet(make_workbook_from_xml('<row><c t="s"><v>9</v></c></row>'))
        is None
    )
    assert parse_first_sheet(make_workbook_from_xml("<row>")) is None


def test_folder_round_trip_preserves_file_names_and_content(
    spark, awkward_dir, tmp_path
):
    files_df = FUEL_WORKBOOKS.read(spark, awkward_dir)
    folder = unpack_files(files_df, str(tmp_path / "with space"))
    assert_same_rows(
        scan_folder(spark, folder), files_df.select("file_name", "content")
    )


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    files_df = frame(spark, "file_name string, content binary", [("../outside", b"x")])
    with pytest.raises(PythonException, match="base name"):
        unpack_files(files_df, str(tmp_path / "inside"))


def csv_field(value):
    if value is None or isinstance(value, float) and not math.isfinite(value):
        return "NA"
    if isinstance(value, float):
        return format(Decimal(repr(value + 0.0)).normalize(), "f")
    return '"' + value.replace('"', '""') + '"' if set(value) & set(',"\r\n') else value


def test_export_formats_rows_as_csv_records(spark, data_dir):
    expected = [[",".join(map(csv_field, row))] for row in read_rows(FUEL, data_dir)]
    assert_same_rows(queries.export_fuel_csv(spark, data_dir), expected)


def test_split_records_handles_every_buffer_boundary():
    records = ["uf,municipio", 'SUL,"SÃO\n""X""\r\n,"', "", '"\n\n",🚗']
    data = "".join(f"{record}\n" for record in records).encode()
    for buffer_size in range(1, len(data) + 1):
        assert (
            sum(
                (
                    chunk.to_pylist()
                    for chunk in split_records(io.BytesIO(data), buffer_size)
                ),
                [],
            )
            == records
        )


@pytest.mark.usefixtures("as_if_large")
def test_export_is_globally_sorted_with_a_header_per_file(spark, awkward_dir, tmp_path):
    publish_fuel_records(FUEL.read(spark, awkward_dir).limit(3), str(tmp_path))
    folder = publish_fuel_records(FUEL.read(spark, awkward_dir), str(tmp_path))
    parts = [
        part.read_bytes().decode().split("\n", 1)
        for part in sorted(Path(folder).glob("part-*"))
    ]
    assert [header for header, _ in parts] == [
        "uf,municipio,combustivel,quantidade,ano"
    ] * 8
    rows = sorted(
        read_rows(FUEL, awkward_dir), key=lambda row: (row[4] is None, row[4] or "")
    )
    expected = "".join(",".join(map(csv_field, row)) + "\n" for row in rows)
    assert "".join(records for _, records in parts) == expected


def read_exported_bytes(folder):
    """Return a completed export's records, without headers, concatenated in file name order."""
    entries = sorted(
        entry for entry in Path(folder).iterdir() if entry.suffix != ".crc"
    )
    assert entries[0].name == "_SUCCESS"
    parts = [part.read_bytes().split(b"\n", 1) for part in entries[1:]]
    assert {header for header, _ in parts} == {
        b"uf,municipio,combustivel,quantidade,ano"
    }
    return b"".join(records for _, records in parts)


def to_csv_bytes_sorted_by_year(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[4] is None, row[4] or ""))
    return "".join(",".join(map(csv_field, row)) + "\n" for row in sorted_rows).encode()


@pytest.fixture
def tiny_files_allowed(monkeypatch):
    monkeypatch.setattr("fleetmix.sources.csv.FEWEST_RECORDS_PER_FILE", 0)


def test_export_sorts_rows_without_shuffling_them(spark, tmp_path):
    years = ["2021", None, "2019", "2021"]
    for file_index in range(3):
        rows = [
            ("SUL", f"{file_index} {n}", "DIESEL", n, years[n % 4]) for n in range(8000)
        ]
        write_rows(tmp_path / "fuel" / f"{file_index}.parquet", FUEL, rows)
    fuel_df = FUEL.load(spark, tmp_path / "fuel")
    with costs_of_work(spark) as metrics:
        folder = publish_fuel_records(fuel_df, str(tmp_path))
    assert metrics.shuffled_rows < 100
    assert read_exported_bytes(folder) == to_csv_bytes_sorted_by_year(
        as_tuples(fuel_df)
    )


@pytest.mark.usefixtures("tiny_files_allowed")
def test_shuffle_free_export_of_edge_case_rows_overwrites_interrupted_export(
    spark, configure, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetmix.sources.csv.RECORDS_PER_FILE", 200)
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    fuel_df = FUEL.read(spark, awkward_dir)
    with stopping_at(SharedPath, "move_to", call=5), pytest.raises(SimulatedCrash):
        publish_fuel_records(fuel_df, str(tmp_path))
    assert not list(tmp_path.rglob("_SUCCESS"))
    for _ in range(2):
        folder = publish_fuel_records(fuel_df, str(tmp_path))
        assert read_exported_bytes(folder) == to_csv_bytes_sorted_by_year(
            read_rows(FUEL, awkward_dir)
        )


@pytest.mark.usefixtures("tiny_files_allowed")
@pytest.mark.parametrize("years", [0, 1, 32, 33])
def test_export_is_sorted_for_any_number_of_years(spark, tmp_path, years):
    rows = [
        (None, "", None, n, str(y) if y else None)
        for n in (2.0, 1.0)
        for y in range(years)
    ]
    write_rows(tmp_path / "fuel", FUEL, rows)
    folder = publish_fuel_records(FUEL.load(spark, tmp_path / "fuel"), str(tmp_path))
    assert read_exported_bytes(folder) == to_csv_bytes_sorted_by_year(rows)


@pytest.mark.usefixtures("tiny_files_allowed")
def test_export_sorts_invalid_utf8_years_by_byte_value(spark, tmp_path):
    # The corrupt year values are synthetic.
    rows = [
        ("SUL", "A", "DIESEL", n, year)
        for n, year in enumerate(["FF", "32", "FE", "FF"])
    ]
    fuel_df = frame(spark, FUEL.schema, rows).selectExpr(
        *FUEL.columns[:4], "string(unhex(ano)) ano"
    )
    records = read_exported_bytes(
        publish_fuel_records(fuel_df, str(tmp_path))
    ).splitlines()
    assert [record.split(b",")[3] for record in records] == [b"1", b"2", b"0", b"3"]


def test_load_stage_prunes_year_partitions(spark, tmp_path):
    rows = [("2019", 1), ("2020", 2), ("0007", 3), ("", 4), (None, 5), ("a/b" * 200, 6)]
    save_stage(frame(spark, SCHEMA, [("1999", 0)]), str(tmp_path), "counts")
    save_stage(frame(spark, SCHEMA, rows), str(tmp_path), "counts")
    assert_same_rows(load_stage(spark, str(tmp_path), "counts", SCHEMA), rows)

    # Deliberately corrupt another year's partition to verify that it is not read.
    for path in (tmp_path / "counts" / "year=2020").glob("*.parquet"):
        path.write_bytes(b"corrupted on purpose")
    assert_same_rows(
        load_stage(spark, str(tmp_path), "counts", SCHEMA, [7]), [("0007", 3)]
    )


def test_save_stage_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "counts").mkdir()
    (tmp_path / "counts" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        save_stage(frame(spark, SCHEMA, [("2019", 1)]), str(tmp_path), "counts")
    assert (tmp_path / "counts" / "notes.txt").read_text() == "mine"


def test_stored_table_overwrites_clears_and_appends_to_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert not table.exists() and table.read().count() == 0
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, str(tmp_path))

    table.replace(frame(spark, SCHEMA, [("2019", 1), ("2020", 2), (None, 3)]))
    snapshot_df = table.read()
    table.replace(frame(spark, SCHEMA, [("2019", 4)]), [2019, 2020])
    table.append(frame(spark, SCHEMA, [("2019", 5)]), batch=7)

    assert_same_rows(table.read(), [("2019", 4), ("2019", 5), (None, 3)])
    assert StoredTable.open(spark, str(tmp_path)) == table
    assert_same_rows(snapshot_df, [("2019", 1), ("2020", 2), (None, 3)])
    assert (table.parts(), table.last_batch()) == ([DEFAULT_YEAR_PARTITION, 2019], 7)
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=2019",
        "part=2020",
    ]


def test_stored_table_ignores_uncommitted_write(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(frame(spark, SCHEMA, [("2019", 1)]))
    with stopping_at(SharedPath, "write_text", after=True), pytest.raises(
        SimulatedCrash
    ):
        table.replace(frame(spark, SCHEMA, [("2019", 2)]))
    assert_same_rows(table.read(), [("2019", 1)])


def test_stored_table_tracks_batch_ids_and_compacts_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetmix.sources.stored.MOST_ADDITIONS", 3)
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(9):
        table.append(frame(spark, SCHEMA, [("2020", batch_id)]), batch_id)
        assert table.last_batch() == batch_id
    assert_same_rows(table.read(), [("2020", batch_id) for batch_id in range(9)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4


def test_compaction_does_not_rewrite_already_compacted_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetmix.sources.stored.MOST_ADDITIONS", 3)
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    file_sets = []
    for batch_id in range(6):
        table.append(frame(spark, SCHEMA, [("2020", batch_id)]))
        file_sets.append(set(table.read().inputFiles()))
    assert (
        file_sets[2].isdisjoint(file_sets[1])
        and file_sets[5] & file_sets[4] == file_sets[2]
    )


def test_conflicting_commit_is_rejected(spark, tmp_path):
    commit_path = SharedPath(spark, str(tmp_path / "commit.json"))
    commit_path.create_atomically("first")
    with pytest.raises(FileExistsError):
        commit_path.create_atomically("second")
    assert commit_path.read_text() == "first"


def test_scratch_folders_without_checkpoint_dir_leave_session_unchanged(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert create_scratch_folder(spark, "test") != create_scratch_folder(spark, "test")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "test")


def test_scratch_folders_are_created_under_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert create_scratch_folder(spark, "test").startswith(
        SharedPath(spark, tmp_path).qualified()
    )


def test_retained_table_outlives_one_scope_and_discard_deletes_immediately(spark):
    with scratch_scope():
        with scratch_scope():
            retained_df = retain_materialized(materialize(spark.range(1)))
            discarded_df = materialize(spark.range(1))
            files = [
                SharedPath(spark, df.inputFiles()[0])
                for df in (retained_df, discarded_df)
            ]
            discard(discarded_df)
            assert not files[1].exists()
        assert files[0].exists()
    assert not files[0].exists()


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    before = create_scratch_folder(spark, "test")
    with scratch_scope():
        within = create_scratch_folder(spark, "test")
    after = create_scratch_folder(spark, "test")
    exists = [SharedPath(spark, folder).exists() for folder in (before, within, after)]
    assert exists == [True, False, True]
