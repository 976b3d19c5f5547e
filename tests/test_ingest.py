"""Compare workbook queries with a naive reference parser and check the ingest jobs' outputs."""

import csv
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest

from fleetmix import queries
from fleetmix.plans.ingest import jobs, ledger
from fleetmix.plans.ingest.sync import run_sync
from fleetmix.sources.stored import StoredTable
from fleetmix.sources.tables import FUEL, FUEL_WORKBOOKS, TYPE_WORKBOOKS, TYPES
from fleetmix.vocabulary import SUPPORTED_TYPES
from tests.support.compare import as_tuples, assert_same_rows, run_reference_query
from tests.support.faults import SimulatedCrash, stopping_at
from tests.support.tables import read_rows, write_data_folder
from tests.support.workbooks import (
    FUEL_HEADER,
    TYPE_HEADER,
    naive_parse_headers,
    naive_parse_number,
    naive_read_rows,
    naive_extract_year,
    make_workbook,
)


def read_sheets(table, data_dir):
    return {
        name: naive_read_rows(content)
        for name, _, content in read_rows(table, data_dir)
    }


def get_data_rows(rows):
    return [cells for row_number, cells in (rows or {}).items() if row_number > 1]


def parse_fuel_rows(file_name, rows):
    return [
        (
            *map(row.get, "ABC"),
            naive_parse_number(row.get("D")),
            naive_extract_year(file_name),
        )
        for row in get_data_rows(rows)
    ]


def find_type_columns(rows):
    headers = naive_parse_headers(rows).items()
    return {
        "uf": [letter for letter, header in headers if header == "uf"],
        "qtde": [letter for letter, header in headers if header[:3] == "qtd"],
        "tipo": [letter for letter, header in headers if header[:4] == "tipo"],
    }


def expected_fuel_rows(data_dir):
    return [
        row
        for sheet in read_sheets(FUEL_WORKBOOKS, data_dir).items()
        for row in parse_fuel_rows(*sheet)
    ]


def expected_type_rows(data_dir):
    type_rows = []
    for name, rows in read_sheets(TYPE_WORKBOOKS, data_dir).items():
        if rows and all(
            len(columns) == 1 for columns in find_type_columns(rows).values()
        ):
            [uf], [qtde], [tipo] = find_type_columns(rows).values()
            type_rows += [
                (
                    name,
                    row.get(uf),
                    naive_parse_number(row.get(qtde)),
                    row.get(tipo),
                    naive_extract_year(name),
                )
                for row in get_data_rows(rows)
            ]
    return type_rows


def expected_type_totals(data_dir):
    counts = defaultdict(list)
    files = defaultdict(set)
    for name, uf, count, tipo, ano in expected_type_rows(data_dir):
        if tipo in SUPPORTED_TYPES:
            counts[ano, uf, tipo].append(count)
            files[ano, uf, tipo].add(name)
    return [
        (*key, None if None in c else sum(c), len(files[key]))
        for key, c in counts.items()
    ]


def test_fuel_rows(spark, data_dir):
    assert_same_rows(
        queries.ingest_fuel_counts(spark, data_dir), expected_fuel_rows(data_dir)
    )


def test_type_rows(spark, data_dir):
    assert_same_rows(
        queries.harmonize_type_table(spark, data_dir), expected_type_rows(data_dir)
    )


def test_type_totals(spark, data_dir):
    expected = [total[:-1] for total in expected_type_totals(data_dir)]
    assert_same_rows(queries.ingest_type_counts(spark, data_dir), expected)


def test_streamed_type_totals(spark, data_dir):
    assert_same_rows(
        queries.stream_type_workbooks(spark, data_dir), expected_type_totals(data_dir)
    )


def test_estimate_from_workbooks(spark, data_dir, tmp_path):
    type_rows = [
        (uf, None, tipo, count, ano)
        for _, uf, count, tipo, ano in expected_type_rows(data_dir)
    ]
    parsed_dir = write_data_folder(
        tmp_path, {FUEL: expected_fuel_rows(data_dir), TYPES: type_rows}
    )
    expected = run_reference_query("fleet_by_type_and_fuel", parsed_dir)
    assert_same_rows(queries.fleet_from_workbooks(spark, data_dir), expected)


def test_ingest_ledger(spark, data_dir):
    expected = []
    for name, arrived_at, content in read_rows(FUEL_WORKBOOKS, data_dir):
        rows = naive_read_rows(content)
        counts = [row[3] or 0.0 for row in parse_fuel_rows(name, rows)]
        run = 1 if arrived_at < datetime(2022, 2, 1, tzinfo=UTC) else 2
        expected.append(
            (
                name,
                run,
                naive_extract_year(name),
                rows is not None,
                len(counts),
                sum(counts, 0.0),
            )
        )
    assert_same_rows(queries.ingest_new_workbooks(spark, data_dir), expected)


def test_incremental_type_totals_over_three_runs(spark, data_dir):
    cutoff = datetime(2022, 2, 1, tzinfo=UTC)
    runs = defaultdict(set)
    run_by_file = {
        name: 1 + (arrived_at >= cutoff)
        for name, arrived_at, _ in read_rows(TYPE_WORKBOOKS, data_dir)
    }
    for name, uf, _, tipo, ano in expected_type_rows(data_dir):
        runs[ano, uf, tipo].add(run_by_file[name])
    expected = [
        (*row, min(runs[row[:3]]), max(runs[row[:3]]))
        for row in expected_type_totals(data_dir)
    ]
    assert_same_rows(queries.ingest_new_type_workbooks(spark, data_dir), expected)


def test_workbook_validation(spark, data_dir):
    expected = []
    for source, table in (("fuel", FUEL_WORKBOOKS), ("type", TYPE_WORKBOOKS)):
        first_file_by_content = {}
        for name, _, content in sorted(read_rows(table, data_dir)):
            rows = naive_read_rows(content)
            match_counts = (
                [len(c) for c in find_type_columns(rows or {}).values()]
                if source == "type"
                else [1]
            )
            checks = {
                "unreadable": rows is None,
                "missing_header": min(match_counts) == 0,
                "ambiguous_header": max(match_counts) > 1,
                "empty": not get_data_rows(rows),
                "no_year": naive_extract_year(name) is None,
            }
            status = next((error for error, failed in checks.items() if failed), "ok")
            row_count = None if rows is None else len(get_data_rows(rows))
            expected.append(
                (
                    source,
                    name,
                    naive_extract_year(name),
                    status,
                    row_count,
                    first_file_by_content.get(content),
                )
            )
            first_file_by_content.setdefault(content, name)
    assert_same_rows(queries.validate_workbooks(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    years_by_header = defaultdict(list)
    for name, rows in read_sheets(TYPE_WORKBOOKS, data_dir).items():
        for letter, normalised in naive_parse_headers(rows or {}).items():
            role = next(
                (
                    role
                    for role, columns in find_type_columns(rows).items()
                    if letter in columns
                ),
                None,
            )
            years_by_header[rows[1][letter], normalised, role].append(
                naive_extract_year(name)
            )
    expected = [
        (
            *key,
            len(years),
            *(agg(filter(None, years), default=None) for agg in (min, max)),
        )
        for key, years in years_by_header.items()
    ]
    assert_same_rows(queries.type_header_drift(spark, data_dir), expected)


@pytest.fixture
def folders(tmp_path):
    fuel_dir, types_dir, output_dir = (
        tmp_path / "run-1234" / name for name in ("fuel", "types", "out")
    )
    fuel_dir.mkdir(parents=True)
    types_dir.mkdir()
    diesel_rows = [
        ("SUL", f"M{number}", "DIESEL", number) for number in range(30, 0, -1)
    ]
    (fuel_dir / "b 2020.xlsx").write_bytes(make_workbook([FUEL_HEADER, *diesel_rows]))
    (fuel_dir / "c 2019.xlsx").write_bytes(
        make_workbook([FUEL_HEADER, ("SUL", "SÃO, X", "ALCOOL", 12345678)])
    )
    (fuel_dir / "a.xlsx").write_bytes(
        make_workbook([FUEL_HEADER, ("SUL", None, "DIESEL", "n/d")])
    )
    (fuel_dir / "notes 2020.txt").write_text("not a workbook")
    (types_dir / "t 2020.xlsx").write_bytes(
        make_workbook([TYPE_HEADER, ("SUL", "X", "AUTOMOVEL", 9)])
    )
    (types_dir / "u.xlsx").write_bytes(
        make_workbook([("QTDE", "TIPO", "UF"), ("1,5", "ONIBUS")])
    )
    (types_dir / "v 2020.xlsx").write_bytes(
        make_workbook([("Estado", "Tipo", "Qtde"), ("SUL", "ONIBUS", 1)])
    )
    return str(fuel_dir), str(types_dir), str(output_dir)


def read_csv_rows(csv_dir):
    rows = []
    for part_file in sorted(Path(csv_dir).glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += list(csv.reader(file))[1:]
    return rows


def test_fuel_ingest_writes_sorted_csv_and_reports_bad_files(spark, folders, caplog):
    fuel_dir, _, output_dir = folders
    jobs.run_fuel_ingest(spark, fuel_dir, output_dir)
    assert jobs.run_fuel_ingest(spark, fuel_dir, output_dir).count() == 32

    rows = read_csv_rows(f"{output_dir}/fuel_lines_csv")
    assert rows[0] == ["SUL", "SÃO, X", "ALCOOL", "12345678", "2019"]
    assert [row[3] for row in rows[1:-1]] == [
        str(number) for number in range(30, 0, -1)
    ]
    assert rows[-1] == ["SUL", "NA", "DIESEL", "NA", "NA"]
    assert read_csv_rows(f"{output_dir}/fuel_lines_rejected_csv") == [
        ["notes 2020.txt", "unreadable"]
    ]
    assert f"1, listed in {output_dir}/fuel_lines_rejected_csv" in caplog.text


def test_type_ingest_writes_sorted_csv_and_reports_bad_headers(spark, folders):
    _, types_dir, output_dir = folders
    jobs.run_type_ingest(spark, types_dir, output_dir)
    published_csv = Path(output_dir, "type_totals.csv").read_text()
    assert published_csv == "ano,uf,tipo,qtde\n2020,SUL,AUTOMOVEL,9\nNA,NA,ONIBUS,NA\n"
    assert read_csv_rows(f"{output_dir}/type_totals_rejected_csv") == [
        ["v 2020.xlsx", "missing_header"]
    ]


def test_restart_reuses_only_completed_up_to_date_stages(spark, folders):
    fuel_dir, _, output_dir = folders

    def list_stage_files(stage):
        return sorted(Path(output_dir, stage).rglob("*.parquet"))

    with stopping_at(jobs, "save_stage", call=2, after=True), pytest.raises(
        SimulatedCrash
    ):
        jobs.run_from_workbooks(spark, *folders)
    completed_files = list_stage_files(jobs.FUEL_STAGE)
    incomplete_files = list_stage_files(jobs.TYPE_STAGE)

    assert jobs.run_from_workbooks(spark, *folders).count() == 20
    assert list_stage_files(jobs.FUEL_STAGE) == completed_files
    assert list_stage_files(jobs.TYPE_STAGE) != incomplete_files

    Path(fuel_dir, "d 2020.xlsx").write_bytes(
        make_workbook([FUEL_HEADER, ("SUL", "X", "ALCOOL", 4)])
    )
    estimate_rows = as_tuples(jobs.run_from_workbooks(spark, *folders))
    assert ("2020", "SUL", "automovel", "alcool", 4.0) in estimate_rows


def test_incremental_ingest_loads_rows_exactly_once_after_crash(spark, folders):
    fuel_dir, _, output_dir = folders
    ledger.run_incremental_ingest(spark, fuel_dir, output_dir)
    initial_rows = as_tuples(ledger.read_ingested_records(spark, output_dir))

    Path(fuel_dir, "d 2020.xlsx").write_bytes(
        make_workbook([FUEL_HEADER, ("SUL", "D", "ALCOOL", 4)])
    )
    with stopping_at(StoredTable, "append"), pytest.raises(SimulatedCrash):
        ledger.run_incremental_ingest(spark, fuel_dir, output_dir)
    assert_same_rows(ledger.read_ingested_records(spark, output_dir), initial_rows)

    Path(fuel_dir, "e 2020.xlsx").write_bytes(
        make_workbook([FUEL_HEADER, ("SUL", "E", "ALCOOL", 5)])
    )
    ledger_df = ledger.run_incremental_ingest(spark, fuel_dir, output_dir)
    assert_same_rows(
        ledger_df.filter("run = 2").select("file_name"),
        [["d 2020.xlsx"], ["e 2020.xlsx"]],
    )
    assert_same_rows(
        ledger.read_ingested_records(spark, output_dir),
        jobs.run_fuel_ingest(spark, fuel_dir, output_dir),
    )


@pytest.mark.parametrize("after_entry", [False, True])
def test_incremental_type_ingest_adds_counts_exactly_once_after_crash(
    spark, folders, after_entry
):
    _, types_dir, output_dir = folders
    with stopping_at(StoredTable, "append", after=after_entry), pytest.raises(
        SimulatedCrash
    ):
        ledger.run_incremental_type_ingest(spark, types_dir, output_dir)
    Path(types_dir, "w 2020.xlsx").write_bytes(
        make_workbook([TYPE_HEADER, ("SUL", "W", "AUTOMOVEL", 4)])
    )
    totals_df = ledger.run_incremental_type_ingest(spark, types_dir, output_dir)
    expected = [
        ("2020", "SUL", "AUTOMOVEL", 13.0, 2, 1, 1),
        (None, None, "ONIBUS", None, 1, 1, 1),
    ]
    assert_same_rows(totals_df, expected)
    rejected = read_csv_rows(f"{output_dir}/growing_type_totals/files_rejected_csv")
    assert rejected == [["v 2020.xlsx", "missing_header"]]


def test_sync_applies_changes_after_crash_without_rewriting_other_years(spark, folders):
    fuel_dir, types_dir, output_dir = folders

    def sync_ethanol_counts():
        ethanol_df = run_sync(spark, *folders).filter("combustivel = 'alcool'")
        return dict(as_tuples(ethanol_df.select("ano", "qtde")))

    def list_2019_files():
        tables = (
            StoredTable.open(spark, f"{output_dir}/synced_{t}")
            for t in ("fuel", "estimate")
        )
        return {
            path
            for table in tables
            for path in table.read().inputFiles()
            if "=2019" in path
        }

    def write_ethanol_workbook(name, count):
        Path(fuel_dir, name).write_bytes(
            make_workbook([FUEL_HEADER, ("SUL", "X", "ALCOOL", count)])
        )

    Path(types_dir, "t 2019.xlsx").write_bytes(
        Path(types_dir, "t 2020.xlsx").read_bytes()
    )
    write_ethanol_workbook("d 2020.xlsx", "n/d")
    assert sync_ethanol_counts() == {"2019": 12345678, "2020": None}
    assert read_csv_rows(f"{output_dir}/synced_fuel_rejected_csv") == [
        ["notes 2020.txt", "unreadable"]
    ]
    untouched_files = list_2019_files()

    write_ethanol_workbook("d 2020.xlsx", 4)
    write_ethanol_workbook("short-lived 2020.xlsx", 100)
    with stopping_at(StoredTable, "replace", call=2, after=True), pytest.raises(
        SimulatedCrash
    ):
        run_sync(spark, *folders)
    Path(fuel_dir, "short-lived 2020.xlsx").unlink()
    assert (
        sync_ethanol_counts() == sync_ethanol_counts() == {"2019": 12345678, "2020": 4}
    )
    assert (
        "2020,SUL,automovel,alcool,4\n"
        in Path(output_dir, "fleet_estimate.csv").read_text()
    )

    Path(types_dir, "t 2020.xlsx").unlink()
    assert sync_ethanol_counts() == {"2019": 12345678}
    assert untouched_files and list_2019_files() == untouched_files
