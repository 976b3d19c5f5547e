"""Test municipal queries with no SQL equivalent against brute-force results or invariants."""

import itertools

import numpy as np
import pytest

from fleetmix import queries
from fleetmix.plans.municipal.summaries import (
    QUANTILES,
    draw_weighted_sample,
    count_reporting_municipalities,
)
from fleetmix.sources.tables import FUEL
from fleetmix.vocabulary import FUEL_CLASSES, FUELS_BY_TYPE
from tests.support.brute_force import compute_class_totals, compute_type_totals
from tests.support.compare import (
    as_tuples,
    assert_same_rows,
    run_reference_query_as_pandas,
)

MUNICIPALITY_YEAR_KEY = ["ano", "uf", "municipio"]
STATE_YEAR_KEY = ["ano", "uf"]


def scale_to_target(cells, group_cols, target_col):
    return (
        cells.value
        / cells.groupby(group_cols).value.transform("sum")
        * cells[target_col]
    )


def test_raking_within_municipalities(spark, data_dir):
    cells = run_reference_query_as_pandas("municipal_pair_margins", data_dir).query(
        "of_type > 0 and of_class > 0"
    )
    cells = cells.assign(value=1.0)
    for _ in range(25):
        cells["value"] = scale_to_target(
            cells, [*MUNICIPALITY_YEAR_KEY, "combustivel"], "of_class"
        )
        cells["value"] = scale_to_target(
            cells, [*MUNICIPALITY_YEAR_KEY, "tipo"], "of_type"
        )
    expected = cells[
        [*MUNICIPALITY_YEAR_KEY, "tipo", "combustivel", "value"]
    ].itertuples(index=False)
    assert_same_rows(queries.rake_municipal_fleet(spark, data_dir), expected)


def test_raking_to_state_totals(spark, data_dir):
    fuel_pdf = run_reference_query_as_pandas("municipal_class_totals", data_dir)
    state_totals = (
        fuel_pdf.groupby([*STATE_YEAR_KEY, "combustivel"])
        .quantidade.sum()
        .rename("pool")
    )
    cells = (
        fuel_pdf.assign(
            ano=(fuel_pdf.year + 1).map("{:04}".format), value=fuel_pdf.quantidade
        )
        .join(
            compute_type_totals(data_dir).sum(axis=1).rename("fleet"),
            on=MUNICIPALITY_YEAR_KEY,
        )
        .join(state_totals, on=state_totals.index.names)
        .query("value > 0 and fleet > 0 and pool > 0")
    )
    for _ in range(10):
        cells["value"] = scale_to_target(cells, MUNICIPALITY_YEAR_KEY, "fleet")
        cells["value"] = scale_to_target(
            cells, [*STATE_YEAR_KEY, "combustivel"], "pool"
        )
    expected = cells[[*MUNICIPALITY_YEAR_KEY, "combustivel", "value"]].itertuples(
        index=False
    )
    assert_same_rows(queries.rake_to_state_totals(spark, data_dir), expected)


def test_nonnegative_allocation_minimizes_misfit(spark, data_dir):
    class_totals, type_totals = compute_class_totals(data_dir).align(
        compute_type_totals(data_dir), join="inner", axis=0
    )
    class_totals, type_totals = (
        totals.fillna(0).round().sort_index() for totals in (class_totals, type_totals)
    )
    cells = queries.nonnegative_fleet(spark, data_dir).toPandas()

    def compute_margin(label_col):
        return cells.groupby([*MUNICIPALITY_YEAR_KEY, label_col]).qtde.sum().unstack()

    # Max-flow min-cut: matched vehicles cannot exceed the capacity of any type-to-fuel cut.
    cut_capacities = [
        class_totals[list(cut)].sum(axis=1)
        + type_totals[
            [t for t, fuels in FUELS_BY_TYPE.items() if set(fuels) - set(cut)]
        ].sum(axis=1)
        for size in range(7)
        for cut in itertools.combinations(FUEL_CLASSES, size)
    ]
    min_misfit = (
        class_totals.sum(axis=1)
        + type_totals.sum(axis=1)
        - 2 * np.min(cut_capacities, axis=0)
    )

    assert len(cells) == 20 * len(type_totals) and cells.qtde.min() >= 0
    assert (compute_margin("tipo")[type_totals.columns] == type_totals).all(axis=None)
    assert (
        (compute_margin("combustivel") - class_totals).abs().sum(axis=1) == min_misfit
    ).all()
    assert (
        cells.join(min_misfit.rename("least"), on=MUNICIPALITY_YEAR_KEY).eval(
            "misfit == least"
        )
    ).all()


def test_reporting_municipalities_are_counted(spark, data_dir):
    fuel_pdf = run_reference_query_as_pandas("usable_fuel_lines", data_dir).query(
        "quantidade > 0"
    )
    expected = []
    for (ano, fuel), group in fuel_pdf.groupby(["ano", "combustivel"]):
        cumulative_pdf = fuel_pdf[
            (fuel_pdf.combustivel == fuel) & (fuel_pdf.ano <= ano)
        ]
        distinct_counts = (
            len(pdf.drop_duplicates(["uf", "municipio"]))
            for pdf in (group, cumulative_pdf)
        )
        expected.append((ano, fuel, len(group), *distinct_counts))
    assert_same_rows(queries.approx_reporting_municipalities(spark, data_dir), expected)


def test_approx_distinct_counts_are_accurate_and_ignore_duplicates_and_order(spark):
    columns = [
        "'SUL' AS uf",
        "string(id) AS municipio",
        "'DIESEL' AS combustivel",
        "1D AS quantidade",
    ]
    fuel_df = spark.range(300_000).selectExpr(*columns, "string(2020 + id % 2) AS ano")
    baseline, with_duplicates = (
        sorted(as_tuples(count_reporting_municipalities(df).drop("lines")))
        for df in (fuel_df.coalesce(1), fuel_df.union(fuel_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert baseline[1][2:] == pytest.approx((150_000, 300_000), rel=0.03)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    groups = (
        run_reference_query_as_pandas("municipal_type_totals", data_dir)
        .groupby(["ano", "tipo"])
        .qtde
    )
    result = as_tuples(queries.approx_fleet_quantiles(spark, data_dir))
    assert len(result) == groups.ngroups
    for ano, tipo, size, *values in result:
        totals = np.sort(groups.get_group((ano, tipo)))
        assert size == len(totals) and values == sorted(values)
        for quantile, value in zip(QUANTILES.values(), values):
            ranks = np.flatnonzero(totals == value) + 1
            assert np.abs(ranks - quantile * size).min() <= 0.005 * size + 1


@pytest.mark.usefixtures("as_if_large")
def test_audit_sample_has_ten_draws_within_one_of_expectation(spark, data_dir):
    fleets = (
        run_reference_query_as_pandas("municipal_fleets", data_dir)
        .query("vehicles > 0")
        .set_index(MUNICIPALITY_YEAR_KEY)
    )
    fleets["due"] = (
        10 * fleets.vehicles / fleets.groupby(STATE_YEAR_KEY).vehicles.transform("sum")
    )
    sample = (
        queries.audit_sample(spark, data_dir)
        .toPandas()
        .set_index(MUNICIPALITY_YEAR_KEY)
    )
    draws = sample.draws.reindex(fleets.index, fill_value=0)

    np.testing.assert_allclose(sample.expected_draws, fleets.due[sample.index])
    assert sample.draws.min() >= 1 and (draws - fleets.due).abs().max() < 1
    assert (draws.groupby(STATE_YEAR_KEY).sum() == 10).all()


def test_audit_sample_depends_on_seed_not_row_order(spark, sample_dir):
    fuel_df = FUEL.read(spark, sample_dir)
    sample = set(as_tuples(draw_weighted_sample(fuel_df, seed=1)))
    assert sample == set(
        as_tuples(draw_weighted_sample(fuel_df.repartition(5, "quantidade"), seed=1))
    )
    assert sample != set(as_tuples(draw_weighted_sample(fuel_df, seed=2)))
