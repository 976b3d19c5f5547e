"""Test the generic operators against brute-force results on skewed input."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmix.operators.components import connected_components
from fleetmix.operators.distribution import (
    apportion,
    sample_proportional_to_size,
    redistribute_excess,
)
from fleetmix.operators.joins import null_safe_join, lookup_join
from fleetmix.operators.least_squares import fit_per_group, solve_simplex_qp
from fleetmix.operators.lineage import materialize, materialize_with_metrics
from fleetmix.operators.neighbours import split_into_leaves, nearest_neighbours
from fleetmix.operators.one_edit import one_edit_groups
from fleetmix.operators.ordered import ordered_scan
from fleetmix.operators.raking import rake_across_rows
from tests.support.brute_force import find_connected_components, within_one_edit
from tests.support.compare import as_tuples, assert_same_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import frame

EXPECTED_ROWS_BY_JOIN_TYPE = {
    "left": [("a", 1, 10), (None, 2, 20), ("b", 3, None)],
    "inner": [("a", 1, 10), (None, 2, 20)],
    "semi": [("a", 1), (None, 2)],
    "anti": [("b", 3)],
}


@pytest.mark.parametrize("how", EXPECTED_ROWS_BY_JOIN_TYPE)
@pytest.mark.parametrize(("threshold", "broadcast"), [("1MB", True), ("10b", False)])
def test_lookup_join_is_null_safe_and_respects_broadcast_threshold(
    spark, configure, how, threshold, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = frame(spark, "k string, n bigint", [("a", 1), (None, 2), ("b", 3)] * 20)
    lookup_df = frame(spark, "k string, v bigint", [("a", 10), (None, 20), ("", 30)])
    joined_df = lookup_join(df, lookup_df, ["k"], how)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
    assert_same_rows(joined_df, EXPECTED_ROWS_BY_JOIN_TYPE[how] * 20)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", EXPECTED_ROWS_BY_JOIN_TYPE)
def test_lookup_join_keeps_hot_keys_spread_across_partitions(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS k"
    df = spark.range(30_000, numPartitions=8).selectExpr(key_expr)
    lookup_df = df.distinct().where("k IS NULL OR k % 2 = 0").selectExpr("k", "1 AS v")
    joined_df = lookup_join(df, lookup_df, ["k"], how)
    partition_ids = (
        joined_df.selectExpr("spark_partition_id() AS task", "*").toPandas().task
    )
    assert partition_ids.value_counts().max() < 3000
    assert_same_rows(joined_df, null_safe_join(df, lookup_df, ["k"], how))


def test_materialize_with_metrics_reports_uncompressed_size(spark):
    materialized = materialize_with_metrics(
        spark.range(100).selectExpr("repeat('x', 1000) AS text", "id"), top="max(id)"
    )
    assert (materialized.rows, materialized.metrics) == (100, {"top": 99})
    assert 100_000 < materialized.bytes < 110_000


@pytest.mark.usefixtures("as_if_large")
def test_ordered_scan_matches_window_functions(spark):
    rng = random.Random(5)
    keys = [rng.choice(["hot", "hot", None, f"k{i % 40}"]) for i in range(600)]
    data = [
        (key, i, rng.randint(0, 9), i if i % 170 == 0 else None)
        for i, key in enumerate(keys)
    ]
    df = frame(spark, "k string, t bigint, n bigint, rare bigint", data)
    window = "OVER (PARTITION BY k ORDER BY t)"
    expected = df.selectExpr(
        "*",
        f"sum(n) {window}",
        "sum(n) OVER (PARTITION BY k)",
        f"lag(rare) IGNORE NULLS {window}",
        f"lead(rare) IGNORE NULLS {window}",
    )
    assert_same_rows(
        ordered_scan(df, ["k"], ["t"], sums={"s": "n"}, nearest={"r": "rare"}), expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("scale", [1, 10**14])
def test_apportion_is_exact_with_ties_and_beyond_64_bits(spark, scale):
    rng = random.Random(7)
    weights = {
        f"m{i:03}": rng.choice([1, 1, 1, 2, rng.randint(1, 50)]) * scale + i % 2
        for i in range(300)
    }
    amount = 777 * scale + 5
    total = sum(weights.values())
    expected = {name: amount * weight // total for name, weight in weights.items()}
    by_remainder = sorted(
        weights, key=lambda name: (-(amount * weights[name] % total), name)
    )
    for name in by_remainder[: amount - sum(expected.values())]:
        expected[name] += 1

    schema = "k string, name string, weight bigint, amount bigint, total_weight bigint"
    df = frame(
        spark, schema, [(None, *entry, amount, total) for entry in weights.items()]
    )
    assert (
        dict(as_tuples(apportion(df, ["k"], "name").select("name", "received")))
        == expected
    )


def test_excess_is_redistributed_until_allocated_or_all_rows_are_capped(spark):
    expected = [
        ("fits", 1.0, 2.0, 1.0),
        ("fits", 3.0, 3.0, 3.0),
        ("cascades", 50.0, 10.0, 10.0),
        ("cascades", 10.0, 15.0, 15.0),
        ("cascades", 10.0, 99.0, 45.0),
        ("full", 9.0, 1.0, 1.0),
        ("full", 1.0, 2.0, 2.0),
    ]
    df = frame(
        spark, "k string, claim double, cap double", [row[:3] for row in expected]
    )
    assert_same_rows(redistribute_excess(df, ["k"], "claim", "cap"), expected)


def test_mean_draws_are_proportional_to_size(spark):
    sizes_expr = "stack(4, 'a', 1D, 'b', 4D, 'c', 27D, 'd', 68D) AS (unit, size)"
    sample_df = sample_proportional_to_size(
        spark.range(4000).selectExpr("id", sizes_expr),
        ["id"],
        "unit",
        "size",
        10,
        seed=1,
    )
    means = dict(as_tuples(sample_df.groupBy("unit").avg("draws")))
    assert means == pytest.approx({"a": 0.1, "b": 0.4, "c": 2.7, "d": 6.8}, abs=0.03)


def test_raking_by_aggregation_equals_raking_by_windows(spark):
    rng = random.Random(2)
    data = [
        (
            f"g{i % 3}",
            rng.uniform(1, 9),
            rng.choice([None, 2.0]),
            rng.uniform(5, 20),
            100.0,
            40.0,
        )
        for i in range(60)
    ]
    df = frame(
        spark,
        "k string, a double, b double, size double, to_a double, to_b double",
        data,
    )
    by_windows, by_aggregation = (
        materialize(
            rake_across_rows(df, ["k"], "size", {"a": "to_a", "b": "to_b"}, 3, limit)
        )
        for limit in (20, 19)
    )
    assert_same_rows(by_aggregation, by_windows)
    assert_same_rows(
        by_windows.groupBy("k").sum("a", "b"),
        [(f"g{i}", 100.0, 40.0) for i in range(3)],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(200, 400)),
        (900, 900),
    ]
    edges += [(rng.randint(600, 700), rng.randint(600, 700)) for _ in range(70)]
    expected = [
        (node, min(component))
        for component in find_connected_components(edges)
        for node in component - {min(component)}
    ]
    assert_same_rows(
        connected_components(frame(spark, "a bigint, b bigint", edges), "a", "b"),
        expected,
    )


def test_one_edit_groups_contain_exactly_the_pairs_one_edit_apart(spark):
    long_text = "AB" * 1500
    texts = {
        "".join(word)
        for size in range(5)
        for word in itertools.product("AB ", repeat=size)
    }
    texts |= {
        long_text,
        long_text[1:],
        long_text + "C",
        long_text[:1499] + "C" + long_text[1500:],
        "C" + long_text[1:-1] + "C",
    }
    df = frame(
        spark, "k string, text string", [*(("x", text) for text in texts), ("y", "AC")]
    )
    groups = as_tuples(one_edit_groups(df, ["k"], "text", "text"))
    actual_pairs = {
        pair
        for (members,) in groups
        for pair in itertools.combinations(sorted(members), 2)
    }
    all_pairs = itertools.combinations(sorted(texts), 2)
    assert actual_pairs == {pair for pair in all_pairs if within_one_edit(*pair)}


def compute_neighbour_recall(spark, points, k, cell_size, checked=slice(None)):
    """Return recall@k of the nearest-neighbour search over the `checked` slice of points."""
    feature_cols = [f"x{axis}" for axis in range(points.shape[1])]
    df = spark.createDataFrame(
        pa.table({"n": range(len(points)), **dict(zip(feature_cols, points.T))})
    )
    neighbours = nearest_neighbours(df, "n", feature_cols, k, cell_size).toPandas()
    neighbours = neighbours.sort_values(["id", "position"])
    assert list(neighbours.id) == list(np.repeat(range(len(points)), k))
    assert (
        not neighbours.duplicated(["id", "peer"]).any()
        and (neighbours.id != neighbours.peer).all()
    )
    true_distances = np.linalg.norm(
        points[neighbours.id] - points[neighbours.peer], axis=1
    )
    np.testing.assert_allclose(neighbours.distance, true_distances, atol=1e-12)
    kth_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[[k]]
        for point in points[checked]
    ]
    return (
        true_distances.reshape(-1, k)[checked] <= np.add(kth_distances, 1e-12)
    ).mean()


def test_neighbour_recall_on_gaussian_points(spark):
    points = np.random.default_rng(5).normal(size=(20_000, 9))
    assert compute_neighbour_recall(spark, points, 5, 4000, checked=slice(500)) >= 0.95


def test_comparisons_scale_linearly_with_point_count():
    points = np.random.default_rng(5).normal(size=(100_000, 9))
    small_cost, large_cost = (
        sum(len(leaf) ** 2 for leaf in split_into_leaves(points[:n], 0))
        for n in (10_000, 100_000)
    )
    assert large_cost <= 11 * small_cost


@pytest.mark.parametrize("cell_size", [300, 5000])
def test_neighbour_recall_with_duplicates_and_outliers(spark, cell_size):
    rng = np.random.default_rng(6)
    points = np.vstack(
        [
            rng.normal(size=(900, 5)) * [5, 2, 1, 0.1, 0],
            np.ones((500, 5)),
            np.nextafter(np.ones((1, 5)), 2),
            rng.normal(size=(10, 5)) * 100,
            np.full((1, 5), 1e7),
        ]
    )
    assert compute_neighbour_recall(spark, points, 3, cell_size) >= 0.99


def test_fit_per_group_recovers_each_groups_coefficients(spark):
    df = spark.range(300).selectExpr(
        "string(id % 2) AS k", "sin(id) AS a", "cos(id) AS b"
    )
    fits_df = fit_per_group(
        df, "k", ["a", "b"], ["2 * a + int(k) * b"], np.linalg.solve
    )
    for key, observations, solution in as_tuples(fits_df):
        assert observations == 150 and solution == pytest.approx(
            [2, int(key)], abs=1e-9
        )


@settings(deadline=None)
@given(seed=st.integers(0, 10**6), observations=st.integers(1, 20))
def test_simplex_qp_solution_satisfies_optimality_conditions(seed, observations):
    rng = np.random.default_rng(seed)
    group_ids = np.array([0, 0, 0, 0, 1, 1, 1, 2])
    design = rng.normal(size=(observations, 8)) * rng.choice([0, 0.01, 1], size=8)
    hessian = design.T @ design
    linear_term = design.T @ rng.normal(size=observations)
    shares = solve_simplex_qp(hessian, linear_term, group_ids)
    gradient = hessian @ shares - linear_term
    for mask in (group_ids == group_id for group_id in range(3)):
        assert shares[mask].min() >= 0 and shares[mask].sum() == pytest.approx(1)
        assert gradient[mask] @ shares[mask] - gradient[mask].min() < 1e-8
