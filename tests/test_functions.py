"""Test the SQL expression helpers on edge cases where they differ from Spark's built-ins."""

import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal
from math import copysign, inf, isfinite, nan

from hypothesis import given
from hypothesis import strategies as st

from fleetmix.functions import calendar, counts, sql, text
from tests.support.tables import frame


def evaluate_sql_expr(spark, sql_expr, data_type, values):
    df = frame(spark, f"x {data_type}", [[value] for value in values]).selectExpr(
        sql_expr
    )
    return [row[0] for row in df.collect()]


def test_missing_values_nullify_strict_sum_but_not_sum_or_zero(spark):
    sums_expr = f"array({counts.strict_sum('x')}, {counts.sum_or_zero('x')})"
    assert evaluate_sql_expr(spark, sums_expr, "double", [1, -3]) == [[-2, -2]]
    for missing_value in (None, nan, inf, -inf):
        assert evaluate_sql_expr(spark, sums_expr, "double", [1, missing_value]) == [
            [None, 1]
        ]


def test_round_half_even_rounds_ties_to_even_without_negative_zero(spark):
    rounded = evaluate_sql_expr(
        spark, counts.round_half_even("x"), "double", [42.5, 7.5, -1.5, None, -0.4]
    )
    assert rounded == [42, 8, -2, None, 0] and copysign(1, rounded[-1]) == 1


def test_parse_number_accepts_only_decimal_notation(spark):
    valid_cases = {"12": 12, "+1e3": 1000, "1.234": 1.234, "-.5": -0.5, "5.": 5}
    invalid_cases = dict.fromkeys(
        ["1,5", "12f", "0x1p3", "NaN", "inf", "1e999", "12\n", "٣", "", None]
    )
    cases = valid_cases | invalid_cases
    assert evaluate_sql_expr(spark, counts.parse_number("x"), "string", cases) == list(
        cases.values()
    )


def test_format_plain_decimal_uses_shortest_form_and_round_trips(spark):
    rng = random.Random(3)
    values = [
        0.0,
        -3.0,
        12345678.0,
        1.234,
        1e-7,
        12345678.5,
        0.1 + 0.2,
        2e23,
        -9e15,
        5e-324,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 15) for _ in range(1000)]
    formatted = evaluate_sql_expr(
        spark, counts.format_plain_decimal("x"), "double", values
    )
    assert formatted == [
        format(Decimal(repr(value)).normalize(), "f") for value in values
    ]

    extreme_values = [
        value
        for (value,) in struct.iter_unpack("d", rng.randbytes(4000))
        if isfinite(value)
    ]
    formatted = evaluate_sql_expr(
        spark, counts.format_plain_decimal("x"), "double", extreme_values
    )
    assert list(map(float, formatted)) == extreme_values and set(
        "".join(formatted)
    ) <= set("-.0123456789")


def test_null_passes_is_not_in_and_propagates_through_if_else(spark):
    not_in_results = evaluate_sql_expr(
        spark, sql.is_not_in("x", ["a"]), "string", ["a", "b", None]
    )
    if_else_results = evaluate_sql_expr(
        spark, sql.if_else_nullable("x", "1", "2"), "boolean", [True, False, None]
    )
    assert (not_in_results, if_else_results) == ([False, True, True], [1, 2, None])


def test_literal_escapes_quotes_and_backslashes(spark):
    label = 'D\'OESTE \\n "ã" \\'
    assert evaluate_sql_expr(spark, sql.literal(label), "string", [""]) == [label]


def test_year_extraction_validation_and_formatting(spark):
    file_names = [
        "frota 2019.xlsx",
        "tipo_201912.xlsx",
        "12-2019-rev2020",
        "tipo 19.xlsx",
    ]
    assert evaluate_sql_expr(
        spark, calendar.extract_year("x"), "string", file_names
    ) == ["2019"] * 3 + [None]
    years = ["0007", "2020\n", " 202", "20201", "２０２０"]
    assert (
        evaluate_sql_expr(spark, calendar.is_year("x"), "string", years)
        == [True] + [False] * 4
    )
    assert evaluate_sql_expr(
        spark, calendar.format_year("x"), "bigint", [7, 10000]
    ) == ["0007", "10000"]


def test_dates_and_months_use_utc(spark):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    dates = evaluate_sql_expr(spark, calendar.to_utc_date("x"), "timestamp", timestamps)
    assert dates == [date(2025, 1, 31), date(1969, 12, 31)]
    month_expr = calendar.format_month(calendar.to_utc_month("x"))
    assert evaluate_sql_expr(spark, month_expr, "timestamp", timestamps) == [
        "2025-01",
        "1969-12",
    ]


def test_repair_encoding_undoes_one_layer_of_mojibake_only(spark):
    # The mojibake names are synthetic test data.
    garbled_once = "SÃO".encode().decode("latin-1")
    garbled_twice = garbled_once.encode().decode("latin-1")
    repaired = evaluate_sql_expr(
        spark,
        text.repair_encoding("x"),
        "string",
        [garbled_once, garbled_twice, "SÃO", f"{garbled_once}€"],
    )
    assert repaired == ["SÃO", garbled_once, "SÃO", f"{garbled_once}€"]


def test_headers_become_snake_case_with_numbered_duplicates():
    headers = ["UF", "Qtd. Veículos", " uf ", "(Tipo)", "Uf"]
    assert text.normalise_headers(headers) == [
        "uf",
        "qtd_veiculos",
        "uf_2",
        "tipo",
        "uf_3",
    ]


@given(st.text())
def test_header_normalisation_yields_ascii_and_is_idempotent(header):
    (name,) = text.normalise_headers([header])
    assert name.isascii() and text.normalise_headers([name]) == [name]
