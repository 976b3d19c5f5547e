"""Test that each monthly release matches the estimate from data received up to that month."""

from datetime import timedelta
from pathlib import Path

import pytest

from fleetmix import queries
from fleetmix.plans.revisions.releases import publish_releases, open_releases
from fleetmix.sources.stored import StoredTable
from fleetmix.sources.tables import EDITIONS, FUEL, REVISIONS, TYPES
from tests.support.compare import as_tuples, assert_same_rows, run_reference_query
from tests.support.faults import SimulatedCrash, stopping_at
from tests.support.tables import (
    START_TIME,
    frame,
    read_rows,
    write_data_folder,
    write_rows,
)


def test_releases_match_point_in_time_estimates(spark, data_dir, tmp_path):
    tables = {
        table: read_rows(table, data_dir)
        for table in (FUEL, TYPES, REVISIONS, EDITIONS)
    }
    expected, previous = [], {}
    for month in sorted(
        {f"{row[-1]:%Y-%m}" for row in tables[REVISIONS] + tables[EDITIONS]}
    ):
        as_of_tables = {
            t: [r for r in tables[t] if f"{r[-1]:%Y-%m}" <= month]
            for t in (REVISIONS, EDITIONS)
        }
        snapshot_dir = write_data_folder(tmp_path / month, tables | as_of_tables)
        revised = run_reference_query("merge_fuel_revisions", snapshot_dir).select(
            FUEL.columns
        )
        write_rows(FUEL.path(snapshot_dir), FUEL, as_tuples(revised))
        current = {
            row[:4]: row[4]
            for row in as_tuples(
                run_reference_query("refresh_fleet_years", snapshot_dir)
            )
        }
        expected += [
            (month, *k, n, previous.get(k), k not in previous)
            for k, n in current.items()
        ]
        previous = current
    assert_same_rows(queries.publish_fleet_releases(spark, data_dir), expected)


def test_incremental_runs_append_months_without_rewriting_closed_months(
    spark, tmp_path
):
    def publish(*days):
        timestamps = {day: START_TIME + timedelta(days=day) for day in days}
        revisions = [
            (n, "SUL", "A", "DIESEL", n, "2020", False, ts, ts)
            for n, ts in timestamps.items()
        ]
        type_rows = [
            ("SUL", "A", "AUTOMOVEL", 0, "2020"),
            ("SUL", "A", "ONIBUS", 1, "2020"),
        ]
        inputs = {FUEL: [], TYPES: type_rows, REVISIONS: revisions, EDITIONS: []}
        input_dfs = (frame(spark, table.schema, rows) for table, rows in inputs.items())
        buses_df = publish_releases(*input_dfs, str(tmp_path)).filter("tipo = 'onibus'")
        return sorted(
            as_tuples(buses_df.select("as_of", "qtde", "previous_qtde", "is_new"))
        )

    def snapshot_files():
        data_files = open_releases(spark, str(tmp_path)).read().inputFiles()
        return {
            *data_files,
            *((path, path.stat().st_mtime_ns) for path in tmp_path.glob("*.csv")),
        }

    assert publish() == []
    assert publish(3) == [("2025-02", 3, None, True)]
    assert publish(3, 9) == [("2025-02", 9, None, True)]
    february_files = snapshot_files()
    with stopping_at(StoredTable, "replace"), pytest.raises(SimulatedCrash):
        publish(3, 9, 70)
    assert open_releases(spark, str(tmp_path)).parts() == [202502]
    assert publish(3, 9, 70) == [("2025-02", 9, None, True), ("2025-04", 70, 9, False)]
    assert february_files < snapshot_files()
    csv_lines = Path(tmp_path, "fleet_release_2025-02.csv").read_text().splitlines()
    assert csv_lines[0] == "as_of,ano,uf,tipo,combustivel,qtde,previous_qtde,is_new"
    assert len(csv_lines) == 21 and csv_lines[1:] == sorted(csv_lines[1:])
    assert "2025-02,2020,SUL,onibus,diesel,9,NA,true" in csv_lines
