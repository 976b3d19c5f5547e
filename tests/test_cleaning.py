"""Tests for municipal data cleaning and external type counts. All misspellings are synthetic."""

from math import nan

import pytest

from fleetmix import queries
from fleetmix.plans.estimate.model import estimate_with_factors
from fleetmix.plans.ingest.harmonize import harmonize_types, run_export_ingest
from fleetmix.plans.quality.cleaning import run_cleaning
from fleetmix.sources.tables import FUEL, TYPES, read_sources
from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.tables import frame, read_rows, write_data_folder

FACTORS_SCHEMA = "ano string, fator_correcao_frota double"


def test_valid_rows_are_standardized_and_invalid_rows_quarantined_unchanged(
    spark, tmp_path
):
    fuel = [
        ("PARÁ", "SÃO BENTO", "DIESEL", 1, "2020"),
        ("PARÃ\x81", "sao  bento", "Diessel", 2, "2020"),
        ("PARA", "SÃO BENTO", "DIESEL", nan, "2020"),
        ("PARÁ", "sao  bento", "DIESEL", -4, "2020"),
        ("PARÁ", "SÃO BENTO", "ONIBUS", None, "2020"),
    ]
    types = [
        ("PARA", "SÃO BENTO", "ONIBUS ", 8, "2020"),
        ("PARÁ", None, None, 16, "2020"),
        ("SEM INFORMACAO", None, "ONIBUS", 32, "2020"),
        *[(None, None, "ONIBUS", 64, "20")] * 2,
    ]
    input_dir = write_data_folder(tmp_path / "in", {FUEL: fuel, TYPES: types})
    for _ in range(2):
        result = run_cleaning(
            spark, FUEL.path(input_dir), TYPES.path(input_dir), str(tmp_path)
        )
    expected = [
        ("fuel", "clean", "2020", "PARÁ", "SÃO BENTO", "Diesel", 2, 3.0),
        ("fuel", "blank_count", "2020", "PARA", "SÃO BENTO", "DIESEL", 1, 0.0),
        ("fuel", "negative_count", "2020", "PARÁ", "sao  bento", "DIESEL", 1, -4.0),
        ("fuel", "other_label", "2020", "PARÁ", "SÃO BENTO", "ONIBUS", 1, 0.0),
        ("type", "clean", "2020", "PARÁ", "SÃO BENTO", "ONIBUS", 1, 8.0),
        ("type", "no_municipality", "2020", "PARÁ", None, None, 1, 16.0),
        ("type", "no_state", "2020", "SEM INFORMACAO", None, "ONIBUS", 1, 32.0),
        ("type", "bad_year", "20", None, None, "ONIBUS", 2, 128.0),
    ]
    assert_same_rows(result, expected)
    expected_corrections = [
        ("uf", None, "PARÃ\x81", "PARÁ"),
        ("uf", None, "PARA", "PARÁ"),
        ("uf", None, "SEM INFORMACAO", "Sem Informação"),
        ("municipio", "PARÁ", "sao  bento", "SÃO BENTO"),
        ("label", "fuel", "Diessel", "DIESEL"),
        ("label", "type", "ONIBUS ", "ONIBUS"),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/respellings"), expected_corrections
    )


def test_cleaning_accounts_for_every_input_row(spark, data_dir):
    result = queries.clean_municipal_tallies(spark, data_dir).toPandas()
    assert not result.duplicated(list(result.columns[:-2])).any()
    row_counts = [len(read_rows(table, data_dir)) for table in (FUEL, TYPES)]
    assert list(result.groupby("tally").lines.sum()) == row_counts


def test_cleaning_edge_cases_matches_with_and_without_broadcast_joins(
    spark, configure, awkward_dir, tmp_path
):
    paths = FUEL.path(awkward_dir), TYPES.path(awkward_dir)
    expected = run_cleaning(spark, *paths, f"{tmp_path}/broadcast").toArrow()
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(run_cleaning(spark, *paths, f"{tmp_path}/filtered"), expected)
    for table in ("clean_tallies", "quarantine", "respellings"):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/filtered/{table}"),
            spark.read.parquet(f"{tmp_path}/broadcast/{table}"),
        )


@pytest.mark.usefixtures("as_if_large")
def test_cleaning_handles_empty_input_without_broadcast_joins(spark, tmp_path):
    assert_same_rows(
        queries.clean_municipal_tallies(spark, write_data_folder(tmp_path, {})), []
    )


def test_csv_ingest_handles_malformed_headers_and_counts(spark, tmp_path):
    csv_text = '﻿UF,uf,Qtd. Veículos,Típo,,ANO\n" a\r\n""b""",x, 1e3\t,NA,,0007\n,x,"1,5","",,\n'
    (tmp_path / "types.csv").write_bytes(csv_text.encode())
    result = run_export_ingest(spark, f"{tmp_path}/types.csv", str(tmp_path))
    assert_same_rows(result, [(' a\r\n"b"', 1000.0, "NA", "0007"), (None,) * 4])


def test_harmonize_types_accepts_numeric_counts_and_explicit_year(spark):
    df = frame(
        spark,
        "Uf string, QTDE double, tipo.x string",
        [("A", 2.5, "B"), ("A", nan, "")],
    )
    expected = [("A", 2.5, "B", "2020"), ("A", None, None, "2020")]
    assert_same_rows(harmonize_types(df, year="2020"), expected)
    with pytest.raises(ValueError, match="Missing header 'ano'"):
        harmonize_types(df)
    with pytest.raises(ValueError, match="Ambiguous header 'qtde'.*Qtd 2"):
        harmonize_types(df.withColumn("Qtd 2", df["QTDE"]), year="2020")


def test_computed_factors_reproduce_published_estimate(spark, data_dir):
    factors_df = queries.correction_factor(spark, data_dir)
    estimate_df = estimate_with_factors(*read_sources(spark, data_dir), factors_df)
    assert_same_rows(
        estimate_df.drop("factor"),
        run_reference_query("fleet_by_type_and_fuel", data_dir),
    )


def test_supplied_factors_override_invalidated_year_and_reject_duplicates(spark):
    years = "2019", "2020", "2021", None
    rows = [("SUL", "A", t, 5, ano) for ano in years for t in ("AUTOMOVEL", "ONIBUS")]
    types_df = frame(
        spark, TYPES.schema, [*rows, ("NORTE", "B", "ONIBUS", None, "2020")]
    )
    fuel_df = frame(spark, FUEL.schema, [])
    factor_rows = [("2020", 0.5), ("2021", nan), (None, 3), ("1999", 1)]
    buses_df = estimate_with_factors(
        fuel_df, types_df, frame(spark, FACTORS_SCHEMA, factor_rows)
    ).where("tipo = 'onibus'")
    expected = [
        ("2019", None, None),
        ("2020", 0.5, 2.0),
        ("2021", None, None),
        (None, 3.0, 15.0),
    ]
    assert_same_rows(buses_df.select("ano", "factor", "qtde"), expected)
    with pytest.raises(ValueError, match="2020 more than once"):
        estimate_with_factors(
            fuel_df, types_df, frame(spark, FACTORS_SCHEMA, [("2020", 1)] * 2)
        )
