"""Check the models' output rows, holdout accuracy and absence of data leakage."""

import numpy as np
import pandas as pd
import pytest

from fleetmix import queries
from fleetmix.functions.sql import with_columns
from fleetmix.plans.learning.forecast import forecast_one_year_ahead
from fleetmix.plans.learning.fuel_mix import predict_fuel_shares
from fleetmix.plans.learning.imputation import impute_type_totals
from fleetmix.plans.learning.profiles import (
    find_nearest_neighbors,
    assign_profile_clusters,
)
from fleetmix.plans.lines import pivot_municipal_sources
from fleetmix.sources.tables import FUEL, TYPES, read_sources
from tests.support.brute_force import (
    compute_class_totals,
    normalize_rows,
    compute_type_totals,
)
from tests.support.compare import (
    as_tuples,
    assert_same_rows,
    run_reference_query_as_pandas,
)
from tests.support.tables import frame

MUNICIPALITY_YEAR_KEY = ["ano", "uf", "municipio"]
MUNICIPALITY_KEY = ["uf", "municipio"]


def pandas_to_tuples(pdf):
    return pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)


def test_nearest_neighbors_match_brute_force(spark, data_dir):
    profiles = normalize_rows(
        compute_type_totals(data_dir).groupby(MUNICIPALITY_KEY).sum()
    )
    neighbors = (
        queries.similar_municipalities(spark, data_dir)
        .toPandas()
        .sort_values("position")
    )
    assert neighbors.groupby(MUNICIPALITY_KEY).ngroups == len(profiles)
    for municipality, group in neighbors.groupby(MUNICIPALITY_KEY):
        distances = (
            (profiles.drop(municipality) - profiles.loc[municipality]) ** 2
        ).sum(axis=1) ** 0.5
        assert list(group.position) == [1, 2, 3, 4, 5]
        np.testing.assert_allclose(group.distance, distances.nsmallest(5), atol=1e-9)
        neighbor_distances = distances[
            list(dict.fromkeys(zip(group.peer_uf, group.peer_municipio)))
        ]
        np.testing.assert_allclose(group.distance, neighbor_distances, atol=1e-12)


@pytest.mark.parametrize("places", [1, 3])
def test_nearest_neighbors_returns_all_pairs_for_small_inputs(spark, places):
    types_df = frame(
        spark,
        TYPES.schema,
        [("SUL", str(n), "ONIBUS", 1, "2020") for n in range(places)],
    )
    assert find_nearest_neighbors(types_df).count() == places * (places - 1)


def test_clusters_converge_with_low_inertia(spark, data_dir):
    profiles = normalize_rows(compute_type_totals(data_dir))
    clusters = (
        queries.cluster_fleet_profiles(spark, data_dir)
        .toPandas()
        .set_index(MUNICIPALITY_YEAR_KEY)
    )
    points = profiles.to_numpy()
    labels = clusters.cluster[profiles.index].to_numpy()

    def compute_centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).permutation(points)[:4]
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(15):
            distances = compute_centroid_distances(distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    distances = compute_centroid_distances(labels)
    assert len(clusters) == len(profiles) and set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    best_inertia = min(map(compute_kmeans_inertia, range(20)))
    assert distances[range(len(points)), labels].sum() <= 1.05 * best_inertia


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir, configure):
    types_df = TYPES.read(spark, sample_dir)
    expected = as_tuples(assign_profile_clusters(types_df))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "5")
    assert_same_rows(assign_profile_clusters(types_df.repartition(3)), expected)


@pytest.mark.parametrize("different", [1, 2, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, different):
    bus_counts = [0] * 300 + [1, 2, 100_000][: different - 1]
    rows = [
        ("SUL", str(municipality), tipo, count, "2020")
        for municipality, bus_count in enumerate(bus_counts)
        for tipo, count in (("AUTOMOVEL", 10_000), ("ONIBUS", bus_count))
    ]
    clusters_df = assign_profile_clusters(frame(spark, TYPES.schema, rows)).select(
        "vehicles", "cluster"
    )
    pairs = set(as_tuples(clusters_df))
    assert len(pairs) == len({cluster for _, cluster in pairs}) == different


def test_fuel_rates_are_valid_shares_that_minimize_squared_error(spark, data_dir):
    shares = normalize_rows(compute_type_totals(data_dir)), normalize_rows(
        compute_class_totals(data_dir)
    )
    type_shares, fuel_shares = shares[0].align(shares[1], join="inner", axis=0)
    result = queries.learn_fuel_rates(spark, data_dir).toPandas()
    assert set(result.ano) == set(type_shares.index.get_level_values("ano"))
    for ano, rows in result.groupby("ano"):
        rates = rows.pivot(index="tipo", columns="combustivel", values="rate")
        residuals = type_shares.loc[ano] @ rates.fillna(0) - fuel_shares.loc[ano]
        gradient = (2 * type_shares.loc[ano].T @ residuals).where(rates.notna())
        # The loss is convex, so its linear approximation bounds any further improvement.
        duality_gap = (gradient * rates).sum().sum() - gradient.min(axis=1).sum()
        assert (
            list(rows.municipalities) == [len(residuals)] * 20
            and rows.rate.between(0, 1).all()
        )
        np.testing.assert_allclose(rates.sum(axis=1), 1)
        assert duality_gap < 1e-9 * len(residuals)


def test_fuel_mix_is_predicted_for_every_municipality_year_with_type_counts(
    spark, data_dir
):
    municipality_years = normalize_rows(compute_type_totals(data_dir)).index
    fuel_shares = normalize_rows(compute_class_totals(data_dir))
    expected = (
        fuel_shares.reindex(municipality_years).melt(ignore_index=False).reset_index()
    )
    split_labels = np.where(expected.municipio.str.len() % 5 == 0, "test", "train")
    expected.insert(4, "role", np.where(expected.value.isna(), "missing", split_labels))

    result = queries.predict_fuel_mix(spark, data_dir).toPandas()
    assert_same_rows(
        pandas_to_tuples(result.drop(columns="predicted")), pandas_to_tuples(expected)
    )
    assert result.predicted.between(0, 1).all()
    np.testing.assert_allclose(result.groupby(MUNICIPALITY_YEAR_KEY).predicted.sum(), 1)


def test_fuel_mix_beats_yearly_mean_baseline_without_leakage(spark, sample_dir):
    fuel_df, types_df = read_sources(spark, sample_dir)
    result = predict_fuel_shares(pivot_municipal_sources(fuel_df, types_df)).toPandas()
    train_means = (
        result.query("role == 'train'").groupby(["ano", "combustivel"]).actual.mean()
    )
    holdout = result.query("role == 'test'").join(
        train_means.rename("naive"), on=["ano", "combustivel"]
    )
    errors = holdout[["predicted", "naive"]].sub(holdout.actual, axis=0).abs().mean()
    assert errors.predicted < 0.5 * errors.naive

    perturbed_df = with_columns(
        fuel_df,
        quantidade="IF(length(municipio) % 5 = 0, sqrt(quantidade), quantidade)",
    )
    perturbed_result = predict_fuel_shares(
        pivot_municipal_sources(perturbed_df, types_df)
    ).drop("actual")
    assert_same_rows(perturbed_result, pandas_to_tuples(result.drop(columns="actual")))


def test_fuel_mix_is_uniform_without_training_data(spark):
    types_df = frame(spark, TYPES.schema, [("SUL", "A", "ONIBUS", 3, "2020")])
    result = predict_fuel_shares(
        pivot_municipal_sources(frame(spark, FUEL.schema, []), types_df)
    )
    assert_same_rows(result.select("role", "predicted"), [("missing", 1 / 6)] * 6)


def test_every_recent_series_is_forecast(spark, data_dir):
    totals = run_reference_query_as_pandas("municipal_class_totals", data_dir)
    recent_totals = totals[totals.year >= totals.year.max() - 1]
    join_keys = [*MUNICIPALITY_YEAR_KEY, "combustivel"]
    expected = recent_totals.assign(ano=(recent_totals.year + 1).astype(str)).merge(
        totals, "left", join_keys
    )

    result = queries.forecast_municipal_fleet(spark, data_dir).toPandas()
    expected = expected[[*join_keys, "quantidade_x", "quantidade_y"]]
    assert_same_rows(
        pandas_to_tuples(result.drop(columns="forecast")), pandas_to_tuples(expected)
    )
    assert np.isfinite(result.forecast).all() and result.forecast.min() >= 0


def test_forecast_beats_previous_year_baseline_without_leakage(spark, sample_dir):
    fuel_df = FUEL.read(spark, sample_dir)
    result = forecast_one_year_ahead(fuel_df).where("ano = '2024'").toPandas()
    errors = result[["forecast", "previous"]].sub(result.actual, axis=0).abs().median()
    assert errors.forecast < 0.5 * errors.previous

    perturbed_df = with_columns(
        fuel_df, quantidade="IF(ano = '2024', quantidade * 3, quantidade)"
    )
    perturbed_result = (
        forecast_one_year_ahead(perturbed_df).where("ano = '2024'").drop("actual")
    )
    assert_same_rows(perturbed_result, pandas_to_tuples(result.drop(columns="actual")))


def test_every_missing_and_holdout_total_is_imputed(spark, data_dir):
    rows = run_reference_query_as_pandas("marked_type_lines", data_dir).dropna(
        subset=MUNICIPALITY_YEAR_KEY
    )
    rows = rows[rows.kept & ~rows.placeholder & ~(rows.qtde < 0)]
    rows = rows[rows.ano.str.fullmatch("[0-9]{4}")]
    totals = rows.groupby([*MUNICIPALITY_YEAR_KEY, "tipo"]).qtde.agg(
        ["sum", "count", "size"]
    )
    expected = []
    for (
        (ano, uf, municipio, tipo),
        total,
        non_null_count,
        row_count,
    ) in totals.itertuples():
        if non_null_count < row_count:
            expected.append((ano, uf, municipio, tipo, "blank", None))
        elif (int(ano) + len(municipio) + len(tipo)) % 20 == 0:
            expected.append((ano, uf, municipio, tipo, "test", total))

    result = queries.impute_blank_type_counts(spark, data_dir).toPandas()
    assert_same_rows(pandas_to_tuples(result.drop(columns="imputed")), expected)
    assert np.isfinite(result.imputed).all() and result.imputed.min() >= 0


def test_imputation_beats_previous_year_baseline_without_leakage(spark, sample_dir):
    types_df = TYPES.read(spark, sample_dir)
    result = impute_type_totals(types_df).toPandas()
    totals = run_reference_query_as_pandas("municipal_type_totals", sample_dir)
    holdout = pd.merge(
        result.query("role == 'test'"), totals.assign(ano=(totals.year + 1).astype(str))
    )
    errors = holdout[["imputed", "qtde"]].sub(holdout.actual, axis=0).abs().median()
    assert len(holdout) > 1000 and errors.imputed < 0.5 * errors.qtde

    is_holdout = "(int(ano) + length(municipio) + length(tipo)) % 20 = 0"
    perturbed_result = impute_type_totals(
        with_columns(types_df, qtde=f"IF({is_holdout}, qtde * 3, qtde)")
    ).drop("actual")
    assert_same_rows(perturbed_result, pandas_to_tuples(result.drop(columns="actual")))
