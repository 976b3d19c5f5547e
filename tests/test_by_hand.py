"""Query tests on small inputs with hand-computed results, including boundary cases."""

from datetime import UTC, date, datetime, timedelta

import pytest

from fleetmix import queries
from fleetmix.sources.tables import EDITIONS, FUEL, REVISIONS, TYPES
from tests.support.compare import assert_same_rows
from tests.support.tables import write_data_folder

JANUARY = datetime(2025, 1, 31, tzinfo=UTC)
FEBRUARY = datetime(2025, 2, 1, tzinfo=UTC)
ELECTRIC_LABEL = "GASOLINA/ELETRICO"


def make_row(label, count, ano=2020, municipio="A", uf="SUL"):
    return uf, municipio, label, count, str(ano)


def make_revision(
    revision_id, count, municipio="A", withdrawn=False, made=JANUARY, received=JANUARY
):
    return (
        revision_id,
        *make_row("DIESEL", count, municipio=municipio),
        withdrawn,
        made,
        received,
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, fuel=(), types=(), revisions=(), editions=()):
        tables = {FUEL: fuel, TYPES: types, REVISIONS: revisions, EDITIONS: editions}
        return getattr(queries, name)(spark, write_data_folder(tmp_path, tables))

    return run_query


def test_edition_changes_use_only_latest_edition(run):
    types = [
        make_row("ONIBUS", 5),
        make_row("MOTONETA", 2),
        make_row("AUTOMOVEL", 7),
        make_row("ONIBUS", 1, 2019),
    ]
    latest = [
        make_row("ONIBUS", 3),
        make_row("ONIBUS", 3),
        make_row("CAMINHAO", 1),
        make_row("AUTOMOVEL", 7),
    ]
    editions = [
        *((*row, FEBRUARY) for row in latest),
        (*make_row("MOTONETA", 2), JANUARY),
    ]
    result = run("edition_changes", types=types, editions=editions).drop(
        "ano", "uf", "municipio"
    )
    expected = [
        ("ONIBUS", "changed", 5.0, 6.0),
        ("MOTONETA", "dropped", 2.0, None),
        ("CAMINHAO", "added", None, 1.0),
    ]
    assert_same_rows(result, expected)


def test_edition_affects_other_states_via_correction_factor(run):
    types = [
        make_row(t, n, uf=uf)
        for uf in ("SUL", "NORTE")
        for t, n in [("AUTOMOVEL", 0), ("ONIBUS", 10)]
    ]
    editions = [
        (*make_row("AUTOMOVEL", 0), JANUARY),
        (*make_row("ONIBUS", 30), JANUARY),
    ]
    result = run("edition_impact", [make_row("DIESEL", 40)], types, editions=editions)
    expected = [
        ("SUL", "onibus", 20.0, 30.0, 10.0),
        ("NORTE", "onibus", 20.0, 10.0, -10.0),
    ]
    assert_same_rows(result.drop("ano", "combustivel"), expected)


def test_state_factor_influence_computes_leave_one_out_factors(run):
    fuel = [
        make_row("DIESEL", n, ano, uf=uf)
        for ano in (2020, 2021)
        for uf, n in [("S", 30), ("N", 10)]
    ]
    types = [make_row("ONIBUS", 10, 2020, uf="S"), make_row("ONIBUS", 10, 2020, uf="N")]
    types += [
        make_row("ONIBUS", None, 2021, uf="S"),
        make_row("ONIBUS", 5, 2021, uf="N"),
    ]
    expected = [
        ("2020", "S", 30.0, 10.0, False, 2.0, 1.0, 1.0),
        ("2020", "N", 10.0, 10.0, False, 2.0, 3.0, -1.0),
        ("2021", "S", 30.0, None, True, None, 2.0, None),
        ("2021", "N", 10.0, 5.0, False, None, None, None),
    ]
    assert_same_rows(run("state_factor_influence", fuel, types), expected)


def test_type_is_suggested_only_within_edit_distance_two(run):
    # The typos are synthetic.
    types = [
        make_row("Onibus", 2),
        make_row("Onibus", None),
        make_row("ONIB", 3),
        make_row("ONI", 4),
        make_row(None, 5),
    ]
    expected = [
        ("Onibus", 2, 2.0, 0, "ONIBUS"),
        ("ONIB", 1, 3.0, 2, "ONIBUS"),
        ("ONI", 1, 4.0, 3, None),
    ]
    assert_same_rows(
        run("match_unknown_type_labels", types=[*types, make_row("ONIBUS", 1)]),
        expected,
    )


def test_revision_history_breaks_timestamp_ties_by_id(run):
    revisions = [
        make_revision(9, 4),
        make_revision(1, 8, withdrawn=True, made=FEBRUARY),
        *[make_revision(2, 6)] * 2,
    ]
    result = run(
        "revision_history",
        [make_row("DIESEL", 1), make_row("DIESEL", 2)],
        revisions=revisions,
    )
    expected = [
        (2, 1, JANUARY, 6.0, 3.0),
        (9, 2, FEBRUARY, 4.0, 6.0),
        (1, 3, None, None, 4.0),
    ]
    columns = "revision_id", "version", "valid_to", "quantidade", "replaced"
    assert_same_rows(result.select(*columns), expected)


def test_revision_affects_only_estimates_for_its_year(run):
    fuel = [make_row("DIESEL", 10, ano) for ano in (2019, 2020)]
    types = [
        make_row(t, n, ano)
        for ano in (2019, 2020)
        for t, n in [("AUTOMOVEL", 0), ("ONIBUS", 5)]
    ]
    result = run(
        "revision_impact", fuel, types, [make_revision(1, 99), make_revision(2, 14)]
    )
    assert_same_rows(result, [("2020", "SUL", "onibus", "diesel", 10.0, 14.0, 4.0)])


def test_late_revision_applies_from_arrival_unless_superseded(run):
    fuel = [make_row("DIESEL", 1), make_row("DIESEL", 100, municipio="B")]
    revisions = [
        make_revision(5, 2),
        make_revision(4, 3, received=FEBRUARY),
        make_revision(6, 200, "B", received=FEBRUARY),
    ]
    result = run("fuel_totals_as_of", fuel, revisions=revisions).select(
        "as_of", "quantidade"
    )
    assert_same_rows(result, [("2025-01", 102.0), ("2025-02", 202.0)])


def test_fleet_concentration_half_share_threshold_is_inclusive(run):
    fuel = [
        make_row("DIESEL", count, municipio=str(n))
        for n, count in enumerate([1, 1, 2, 4, 0, -5])
    ]
    assert_same_rows(
        run("fleet_concentration", fuel), [("2020", "Diesel", 4, 8.0, 1.5, 20 / 64, 1)]
    )


def test_fuel_share_change_attributes_municipality_growth_to_weight_shift(run):
    fuel = [
        make_row("DIESEL", 10, 2019),
        make_row("DIESEL", 30),
        make_row("DIESEL", 99, municipio="NEW"),
    ]
    fuel += [make_row("GASOLINA", 10, ano, "B") for ano in (2019, 2020, 2022)]
    result = run("fuel_share_change", fuel).filter("combustivel = 'Diesel'")
    assert_same_rows(result, [("2020", "SUL", "Diesel", 2, 0.5, 0.5, 0.75)])


def test_leading_fuel_spells_end_at_year_gaps_and_break_ties_by_name(run):
    fuel = [make_row("GASOLINA", 5, ano) for ano in (2016, 2017, 2019, 2020)] + [
        make_row("DIESEL", 5)
    ]
    expected = [
        ("2016", "2017", "Gasolina", 2, None),
        ("2019", "2019", "Gasolina", 1, "Gasolina"),
        ("2020", "2020", "Diesel", 1, "Gasolina"),
    ]
    assert_same_rows(run("leading_fuel_spells", fuel).drop("uf", "municipio"), expected)


def test_missing_years_and_null_counts_are_linearly_interpolated(run):
    counts = {2017: 0, 2018: None, 2020: 10, 2021: None}
    result = run(
        "fill_missing_years",
        types=[make_row("ONIBUS", n, ano) for ano, n in counts.items()],
    )
    expected = [
        ("2017", 0.0, False),
        ("2018", 10 / 3, True),
        ("2019", 20 / 3, True),
        ("2020", 10.0, False),
    ]
    assert_same_rows(result.select("ano", "qtde", "filled"), expected)


def test_spikes_require_ratio_above_five_and_consecutive_years(run):
    series = {
        "LIMIT": [1, 10, 2],
        "OVER": [1, 11, 2],
        "ZERO": [0, 50, 2],
        "GAP": [1, 50, None, 1],
    }
    types = [
        make_row("ONIBUS", count, ano, name)
        for name, counts in series.items()
        for ano, count in enumerate(counts, 2019)
    ]
    expected = [("2020", "SUL", "OVER", "ONIBUS", 11.0, 1.0, 2.0, 5.5)]
    assert_same_rows(run("count_spikes", types=types), expected)


def test_adoption_curve_fits_odds_that_triple_each_year(run):
    fuel = [
        make_row(ELECTRIC_LABEL, n, ano)
        for ano, n in [(2018, 0.5), (2019, 1.5), (2020, 2.5)]
    ]
    fuel += [make_row("DIESEL", 3 - count, ano) for *_, count, ano in fuel]
    fuel += [make_row(ELECTRIC_LABEL, 1, ano, "TOO SHORT") for ano in (2019, 2020)]
    expected = [("SUL", "A", 3, "2020", 3.0, 3 / 4, 729 / 730)]
    assert_same_rows(run("electric_adoption_curves", fuel), expected)


def test_loss_ledger_assigns_first_matching_status_to_each_row(run):
    fuel = [
        make_row("X", None, uf="Sem Informação"),
        make_row("X", 2, uf=None),
        make_row("X", 3),
    ]
    fuel += [
        make_row("DIESEL", None),
        make_row("DIESEL", 5, municipio="B"),
        make_row("ALCOOL", -6),
    ]
    expected = [
        ("fuel", "placeholder_state", 1, 0.0),
        ("fuel", "missing_key", 1, 2.0),
        ("fuel", "other_label", 1, 3.0),
        ("fuel", "blank_count", 1, 0.0),
        ("fuel", "voided", 1, 5.0),
        ("fuel", "used", 1, -6.0),
        ("type", "used", 2, 14.0),
    ]
    result = run("tally_loss_ledger", fuel, [make_row("ONIBUS", 7, uf=None)] * 2)
    assert_same_rows(result.drop("ano"), expected)


def test_revision_to_exactly_double_or_half_raises_no_alert(run):
    revisions = [
        make_revision(n, count) for n, count in enumerate([20, 20.5, 5, 4.5, None])
    ]
    revisions += [
        make_revision(5, 10, withdrawn=True),
        make_revision(6, 9, "ZERO"),
        make_revision(7, 9, "NEW"),
        revisions[1],
    ]
    fuel = [
        make_row("DIESEL", 4),
        make_row("DIESEL", 6),
        make_row("DIESEL", 0, municipio="ZERO"),
    ]
    result = run("stream_revision_alerts", fuel, revisions=revisions).select(
        "revision_id", "reason"
    )
    assert_same_rows(result, [(1, "rise"), (3, "fall"), (4, "blank"), (5, "withdrawn")])


def test_revision_delayed_exactly_one_day_is_not_late(run):
    late_arrival = FEBRUARY + timedelta(microseconds=1)
    revisions = [
        make_revision(1, 1, received=FEBRUARY),
        *[make_revision(2, 1, withdrawn=True, received=late_arrival)] * 2,
    ]
    result = run("stream_revision_activity", revisions=revisions)
    assert_same_rows(result, [(date(2025, 1, 31), "SUL", 2, 1, 1, late_arrival)])
