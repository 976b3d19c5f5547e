"""Test duplicate fuel key detection and its shuffle cost, on synthetic municipalities and labels."""

from math import inf, nan

import pytest

from fleetmix import queries
from fleetmix.plans.quality.losses import find_duplicate_keys
from fleetmix.sources.tables import FUEL
from tests.support.compare import as_tuples, assert_same_rows, run_reference_query
from tests.support.costs import costs_of_work
from tests.support.tables import write_data_folder

NUM_LABELS = 20


def make_synthetic_fuel_df(spark, num_rows, municipality_expr, label_expr, tasks):
    return spark.range(num_rows, numPartitions=tasks).selectExpr(
        "'SUL' AS uf",
        f"string({municipality_expr}) AS municipio",
        f"string({label_expr}) AS combustivel",
        "2D AS quantidade",
        "'2020' AS ano",
    )


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_unique_keys_are_not_shuffled_individually(
    spark, configure, broadcast_threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    unique_df = make_synthetic_fuel_df(
        spark, 40_000, f"id DIV {NUM_LABELS}", f"id % {NUM_LABELS}", tasks=4
    )
    duplicates_df = make_synthetic_fuel_df(
        spark, 100, "id * 7", f"id % {NUM_LABELS}", tasks=1
    )
    with costs_of_work(spark) as metrics:
        actual = as_tuples(find_duplicate_keys(unique_df.union(duplicates_df)))
    assert 0 < metrics.shuffled_rows < 40_000 / 5
    expected = [
        ("2020", "SUL", str(n * 7), str(n % NUM_LABELS), 2, 1, 4.0, 2.0)
        for n in range(100)
    ]
    assert_same_rows(actual, expected)


def test_unclustered_input_uses_no_more_memory_than_group_by_count(spark):
    num_municipalities = 400_000
    fuel_df = make_synthetic_fuel_df(
        spark,
        2 * num_municipalities,
        f"id % {num_municipalities}",
        f"id % {NUM_LABELS + 1}",
        tasks=2,
    )
    with costs_of_work(spark) as baseline_metrics:
        fuel_df.selectExpr("xxhash64(*) AS key").groupBy("key").count().filter(
            "count > 1"
        ).collect()
    with costs_of_work(spark) as metrics:
        assert not as_tuples(find_duplicate_keys(fuel_df))
    assert 0 < metrics.task_memory <= baseline_metrics.task_memory


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_finds_edge_case_duplicates_for_frequent_and_rare_labels(
    spark, configure, tmp_path, broadcast_threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    labels = [None, "", "D'A\\", "${env:HOME}", *map(str, range(NUM_LABELS))]
    rows = [("SUL", str(n), label, 1, "2020") for n in range(300) for label in labels]
    report_keys = [
        (None, None, None),
        ("A", None, None),
        (None, "A", None),
        ("SUL", "7", "2020"),
    ]
    counts = [[5], [5, 5], [5, 3, 5], [None, nan, inf, 0.0], [0.0, -0.0]]
    for i, (uf, municipio, ano) in enumerate(report_keys):
        for n, label in enumerate([*labels[:6], "RARE", "RARER"]):
            rows += [
                (uf, municipio, label, count, ano)
                for count in counts[(i + n) % len(counts)]
            ]
    input_dir = write_data_folder(tmp_path, {FUEL: rows})
    expected = run_reference_query("repeated_fuel_keys", input_dir)
    with costs_of_work(spark) as metrics:
        assert_same_rows(queries.repeated_fuel_keys(spark, input_dir), expected)
    assert metrics.shuffled_rows < len(rows) / 5


def test_distinguishes_invalid_utf8_labels(spark):
    # The corrupted labels are synthetic.
    label_expr = f"unhex(hex(IF(id % {NUM_LABELS} < 2, 254, 65) + id % {NUM_LABELS}))"
    unique_df = make_synthetic_fuel_df(
        spark, 4000, f"id DIV {NUM_LABELS}", label_expr, tasks=1
    )
    duplicate_df = make_synthetic_fuel_df(
        spark, 1, "id + 3", "unhex(hex(id + 255))", tasks=1
    )
    result_df = find_duplicate_keys(unique_df.union(duplicate_df))
    assert_same_rows(
        result_df.selectExpr("municipio", "hex(combustivel)", "lines"), [("3", "FF", 2)]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("copies", [0, 1, 3])
def test_handles_table_of_all_null_rows(spark, tmp_path, copies):
    input_dir = write_data_folder(tmp_path, {FUEL: [(None,) * 5] * copies})
    expected = [(None, None, None, None, copies, 1, 0.0, 0.0)] if copies > 1 else []
    assert_same_rows(queries.repeated_fuel_keys(spark, input_dir), expected)
