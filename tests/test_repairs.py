"""Test that repairs recover the clean estimate from deliberately corrupted source data."""

from fleetmix.plans.estimate.model import estimate_fleet
from fleetmix.plans.quality.repairs import (
    estimate_with_imputation,
    estimate_with_respelling,
)
from fleetmix.sources.tables import FUEL, TYPES, read_sources
from fleetmix.vocabulary import FUEL_CLASS_BY_LABEL, ESTIMATE_KEY, SUPPORTED_TYPES
from tests.support.compare import as_tuples, assert_same_rows, run_reference_query
from tests.support.tables import frame


def make_constant_counts(labels):
    return [
        (
            uf,
            f"M{municipality_id}",
            label,
            10.0 * municipality_id * (label_index + 1),
            ano,
        )
        for uf in ("PARÁ", "SUL")
        for municipality_id in (1, 2, 3)
        for label_index, label in enumerate(labels)
        for ano in ("2019", "2020", "2021")
    ]


def assert_restores_the_clean_estimate(spark, repair_fn, fuel_rows, type_rows):
    def make_source_dfs(fuel_rows, type_rows):
        return frame(spark, FUEL.schema, fuel_rows), frame(
            spark, TYPES.schema, type_rows
        )

    clean_df = estimate_fleet(
        *make_source_dfs(
            make_constant_counts(FUEL_CLASS_BY_LABEL),
            make_constant_counts(SUPPORTED_TYPES),
        )
    )
    result = repair_fn(*make_source_dfs(fuel_rows, type_rows)).toArrow()
    assert_same_rows(result.select([*ESTIMATE_KEY, "qtde_after"]), clean_df)
    assert result["qtde_before"].null_count > result["qtde_after"].null_count == 0


def test_respelling_fixes_state_mojibake_and_misspelled_labels(spark):
    # The mis-encoded state name and the typos are synthetic.
    typos = {"DIESEL": "Diessel", "ONIBUS": "ONIBUS\xa0"}
    fuel_rows = [
        (uf.encode().decode("latin-1"), municipio, typos.get(label, label), count, ano)
        for uf, municipio, label, count, ano in make_constant_counts(
            [*FUEL_CLASS_BY_LABEL, "SEM MOTOR", None]
        )
    ]
    type_rows = make_constant_counts(
        [*(typos.get(label, label) for label in SUPPORTED_TYPES), "REBOQUE"]
    )
    assert_restores_the_clean_estimate(
        spark, estimate_with_respelling, fuel_rows, type_rows
    )


def test_respelling_fixes_state_with_missing_accent_in_one_year(spark):
    type_rows = [
        ("PARA" if (uf, fields[-1]) == ("PARÁ", "2020") else uf, *fields)
        for uf, *fields in make_constant_counts(SUPPORTED_TYPES)
    ]
    fuel_df = frame(spark, FUEL.schema, make_constant_counts(FUEL_CLASS_BY_LABEL))
    repaired_df = estimate_with_respelling(
        fuel_df, frame(spark, TYPES.schema, type_rows)
    )
    clean_df = estimate_fleet(
        fuel_df, frame(spark, TYPES.schema, make_constant_counts(SUPPORTED_TYPES))
    )
    assert_same_rows(repaired_df.select(*ESTIMATE_KEY, "qtde_after").dropna(), clean_df)


def test_imputed_total_is_at_least_sum_of_non_null_counts(spark):
    rows = [("ONIBUS", 1, "2019"), ("ONIBUS", 30, "2020"), ("ONIBUS", None, "2020")]
    rows += [
        ("ONIBUS", 1, "2021"),
        *(("AUTOMOVEL", 10, ano) for ano in ("2019", "2020", "2021")),
    ]
    types_df = frame(spark, TYPES.schema, [("SUL", "A", *row) for row in rows])
    fuel_df = frame(spark, FUEL.schema, [("SUL", "A", "DIESEL", 40, "2020")])
    buses_df = estimate_with_imputation(fuel_df, types_df).filter(
        "ano = '2020' AND tipo = 'onibus'"
    )
    assert_same_rows(buses_df.select("qtde_before", "qtde_after"), [(None, 30.0)])


def test_imputation_restores_year_with_null_counts(spark):
    type_rows = [
        (
            uf,
            municipio,
            label,
            None if (municipio, label, ano) == ("M2", "ONIBUS", "2020") else count,
            ano,
        )
        for uf, municipio, label, count, ano in make_constant_counts(SUPPORTED_TYPES)
    ]
    type_rows += [
        ("SUL", "M2", "ONIBUS", 7, "2020"),
        ("SUL", None, "MOTONETA", None, "2021"),
    ]
    fuel_rows = make_constant_counts(FUEL_CLASS_BY_LABEL)
    assert_restores_the_clean_estimate(
        spark, estimate_with_imputation, fuel_rows, type_rows
    )


def test_pre_repair_values_match_published_estimate(spark, data_dir):
    published_rows = as_tuples(run_reference_query("fleet_by_type_and_fuel", data_dir))
    for repair_fn in (estimate_with_respelling, estimate_with_imputation):
        result_df = repair_fn(*read_sources(spark, data_dir)).filter(
            "qtde_before IS NOT NULL"
        )
        expected = [row for row in published_rows if row[-1] is not None]
        assert_same_rows(result_df.select(*ESTIMATE_KEY, "qtde_before"), expected)
