"""Tests that the CLI dispatches each command to its job with the right arguments."""

import re
from pathlib import Path

import pytest

from fleetmix import queries
from fleetmix.cli import COMMANDS, main
from fleetmix.plans.ingest.jobs import unpack_fuel_workbooks, unpack_type_workbooks
from fleetmix.sources.tables import EDITIONS, FUEL, REVISIONS, TYPES

OUTPUTS_BY_COMMAND = {
    "validate {fuel_dir} {type_dir}": "workbook_checks_csv",
    "ingest-fuel {fuel_dir}": "fuel_lines_csv",
    "ingest-types {type_dir}": "type_totals.csv",
    "ingest-new-fuel {fuel_dir}": "fuel_ledger/commits",
    "ingest-new-types {type_dir}": "growing_type_totals/commits",
    "ingest-type-export {types}": "type_lines/year=2020",
    "clean {fuel} {types}": "quarantine/year=2020",
    "estimate-with-factors {fuel} {types} {factors}": "fleet_estimate.csv",
    "sync {fuel_dir} {type_dir}": "fleet_estimate.csv",
    "release {fuel} {types} {feed} {editions}": "fleet_release_2025-02.csv",
    "estimate {fuel} {types}": "fleet_estimate.csv",
    "from-workbooks {fuel_dir} {type_dir}": "fleet_estimate.csv",
    "refresh {fuel} {types} {editions}": "fleet_estimate/commits",
    "merge-revisions {fuel} {feed}": "fuel_tally/commits",
    "stage {fuel} {types}": "both_tallies/year=2020",
    "export-fuel {fuel}": "fuel_tally_csv",
    "query state_coverage {data_dir}": "state_coverage.parquet",
    "watch-fuel {fuel}": "live_fuel_totals/commits",
    "watch-type-workbooks {type_dir}": "live_type_totals/commits",
    "watch-estimate {fuel} {types}": "live_fleet_estimate/commits",
    "watch-revised-totals {feed} {fuel}": "revised_fuel_totals/commits",
    "watch-alerts {feed} {fuel}": "revision_alerts/commits",
    "watch-activity {feed}": "revision_activity/commits",
    "watch-bursts {feed}": "revision_bursts/commits",
}


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir, tmp_path_factory):
    factors_path = tmp_path_factory.mktemp("factors") / "factors.csv"
    factors_path.write_text("ano,fator_correcao_frota\n2020,1.05\n2021,NA\n")
    tables = {"fuel": FUEL, "types": TYPES, "editions": EDITIONS, "feed": REVISIONS}
    return {name: table.path(awkward_dir) for name, table in tables.items()} | {
        "data_dir": awkward_dir,
        "factors": factors_path,
        "fuel_dir": unpack_fuel_workbooks(spark, awkward_dir),
        "type_dir": unpack_type_workbooks(spark, awkward_dir),
    }


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_output_and_preserves_unrelated_files(inputs, tmp_path, command):
    (usage,) = (usage for usage in OUTPUTS_BY_COMMAND if usage.split()[0] == command)
    (tmp_path / "notes.txt").write_text("mine")
    main([*(arg.format(**inputs) for arg in usage.split()), str(tmp_path)])
    assert (tmp_path / OUTPUTS_BY_COMMAND[usage]).exists()
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ] == queries.__all__


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "in", "out"])


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"### \[(\w+)\]", query_docs)) == queries.__all__
