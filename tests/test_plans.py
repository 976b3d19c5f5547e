"""Test the structure of the physical plans and the handling of empty input."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetmix import queries
from tests.support.plans import get_physical_plan
from tests.support.tables import write_data_folder


def test_concurrent_queries_return_no_rows_on_empty_input(spark, tmp_path):
    empty_dir = write_data_folder(tmp_path, {})

    def count_result_rows(name):
        return len(getattr(queries, name)(spark, empty_dir).toArrow())

    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(
            zip(queries.__all__, pool.map(count_result_rows, queries.__all__))
        )
    assert {name: count for name, count in row_counts.items() if count} == {
        "type_fuel_dictionary": 20
    }


def test_estimate_scans_each_source_once_without_joins(spark, awkward_dir):
    plan = get_physical_plan(queries.assemble_fleet(spark, awkward_dir))
    scans = re.findall("ReadSchema: (.*)", plan)
    assert len(scans) == 2 and not any("municipio" in columns for columns in scans)
    assert "In(combustivel" in plan and "In(tipo" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
    assert "Join" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["top_electric_municipalities", "approx_dominant_municipalities"]
)
def test_rankings_apply_partial_limit_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(getattr(queries, name)(spark, awkward_dir)),
    )


@pytest.mark.parametrize("name", ["fuel_line_shares", "scale_to_local_totals"])
def test_rows_are_not_shuffled_when_totals_are_small(spark, awkward_dir, name):
    assert "hashpartitioning" not in get_physical_plan(
        getattr(queries, name)(spark, awkward_dir)
    )
