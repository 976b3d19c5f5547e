"""Test name clustering against brute force, and record linkage against known true matches."""

import itertools
import re
import unicodedata
from collections import Counter

import pytest

from fleetmix import queries
from fleetmix.plans.names.linkage import link_unmatched_reports
from fleetmix.sources.tables import FUEL, TYPES
from tests.support.brute_force import find_connected_components, within_one_edit
from tests.support.compare import (
    as_tuples,
    assert_same_rows,
    run_reference_query_as_pandas,
)
from tests.support.tables import frame, read_rows


def count_rows_by_municipality(data_dir):
    rows = read_rows(FUEL, data_dir) + read_rows(TYPES, data_dir)
    return Counter(row[:2] for row in rows if None not in row[:2])


def normalize_name(name):
    unaccented = "".join(
        c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)
    )
    return " ".join(re.findall("[A-Za-z0-9]+", unaccented)).upper()


def repair_mojibake(name):
    try:
        return name.encode("latin-1").decode()
    except UnicodeError:
        return name


def test_canonical_names(spark, data_dir):
    counts = count_rows_by_municipality(data_dir)
    repaired_counts = Counter()
    canonical = {}
    for (uf, name), row_count in counts.items():
        repaired_counts[uf, repair_mojibake(name)] += row_count
    for uf, name in sorted(
        repaired_counts,
        key=lambda municipality: (-repaired_counts[municipality], municipality),
    ):
        canonical.setdefault((uf, normalize_name(name)), name)
    expected = [
        (
            uf,
            name,
            row_count,
            repair_mojibake(name),
            normalize_name(repair_mojibake(name)),
            canonical[uf, normalize_name(repair_mojibake(name))],
        )
        for (uf, name), row_count in counts.items()
    ]
    assert_same_rows(queries.canonical_place_names(spark, data_dir), expected)


def test_name_clusters(spark, data_dir):
    counts = count_rows_by_municipality(data_dir)
    expected = []
    for uf, municipalities in itertools.groupby(
        sorted(counts), key=lambda municipality: municipality[0]
    ):
        normalized = {name: normalize_name(name) for _, name in municipalities}
        pairs = itertools.combinations_with_replacement(normalized, 2)
        for cluster in find_connected_components(
            (a, b) for a, b in pairs if within_one_edit(normalized[a], normalized[b])
        ):
            _, most_frequent = min((-counts[uf, name], name) for name in cluster)
            expected += [(uf, name, most_frequent, len(cluster)) for name in cluster]
    assert_same_rows(queries.place_name_clusters(spark, data_dir), expected)


def test_each_unmatched_report_is_listed_once(spark, data_dir):
    gaps = run_reference_query_as_pandas("municipal_tally_gap", data_dir).query(
        "presence != 'both'"
    )
    unmatched_keys = set(zip(gaps.presence.str[:4], gaps.ano, gaps.uf, gaps.municipio))
    actual_keys = [
        row[:4]
        for row in as_tuples(queries.link_unmatched_municipalities(spark, data_dir))
    ]
    assert len(actual_keys) == len(set(actual_keys))
    assert {row for row in actual_keys if row[2] in set(gaps.uf)} == unmatched_keys


@pytest.mark.usefixtures("as_if_large")
def test_unmatched_reports_link_to_correct_municipality(spark):
    # The misspelled and misfiled reports are synthetic.
    fleet_sizes = {
        ("SUL", "SÃO BENTO"): 100,
        ("NORTE", "SÃO BENTO"): 900,
        ("PARÁ", "VILA ALTA"): 50,
    }
    misfiled = {
        ("fuel", "2018", "SUL", "SÃO BENTO"): ("SUL", "São Bentto"),
        ("fuel", "2020", "SUL", "SÃO BENTO"): ("Sem Informação", "SÃO BENTO"),
        ("fuel", "2020", "NORTE", "SÃO BENTO"): (None, "SAO BENTO"),
        ("type", "2018", "PARÁ", "VILA ALTA"): (
            "PARÃ\x81",
            "VILA ALTA (obs.: lote\nrevisto)",
        ),
        ("fuel", "2021", "PARÁ", "VILA ALTA"): ("PARÁ", "VILA ALZA"),
        ("type", "2021", "PARÁ", "VILA ALTA"): ("PARÁ", "VLA ALTA"),
    }

    def make_rows(source, label):
        return [
            (
                *misfiled.get((source, ano, *municipality), municipality),
                label,
                size + int(ano) % 7,
                ano,
            )
            for municipality, size in fleet_sizes.items()
            for ano in map(str, range(2017, 2022))
        ]

    fuel_rows = [
        *make_rows("fuel", "DIESEL"),
        ("SUL", "VILA ALTA", "DIESEL", 50, "2021"),
    ]
    fuel_rows.append(("Não se Aplica", "SÃO BENTO", "DIESEL", 90_000, "2020"))
    fuel_rows.append(("SUL", "SÃO BENTO", "DIESEL", 100, "2024"))
    links_df = link_unmatched_reports(
        frame(spark, FUEL.schema, fuel_rows),
        frame(spark, TYPES.schema, make_rows("type", "ONIBUS")),
    )
    matches = {row[:4]: row[5:7] for row in as_tuples(links_df)}
    for (source, ano, *true_municipality), reported_municipality in misfiled.items():
        assert matches[source, ano, *reported_municipality] == tuple(true_municipality)
    assert matches["type", "2018", "SUL", "SÃO BENTO"] == ("SUL", "São Bentto")
    assert matches["fuel", "2021", "SUL", "VILA ALTA"] == (None, None)
    assert matches["fuel", "2020", "Não se Aplica", "SÃO BENTO"] == (None, None)
    reasons = {row[:4]: row[-1] for row in as_tuples(links_df)}
    assert reasons["fuel", "2024", "SUL", "SÃO BENTO"] == "year_not_covered"
    assert reasons["fuel", "2021", "SUL", "VILA ALTA"] == "not_in_other_tally"
    assert reasons["fuel", "2020", None, "SAO BENTO"] == "no_state"
