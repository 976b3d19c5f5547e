"""Tests for ranking reports by anomaly score, using injected errors."""

import random

import pytest

from fleetmix import queries
from fleetmix.plans.lines import pivot_municipal_sources
from fleetmix.plans.quality.suspects import rank_reports_by_anomaly_score
from fleetmix.sources.tables import FUEL, TYPES
from tests.support.brute_force import compute_class_totals, compute_type_totals
from tests.support.tables import frame


@pytest.mark.usefixtures("as_if_large")
def test_every_report_is_ranked_by_its_score(spark, data_dir):
    ranked_pdf = (
        queries.score_suspect_reports(spark, data_dir)
        .toPandas()
        .sort_values("position")
    )
    for source, reports in (
        ("fuel", compute_class_totals(data_dir)),
        ("type", compute_type_totals(data_dir)),
    ):
        source_pdf = ranked_pdf[ranked_pdf.tally == source]
        assert list(source_pdf.position) == list(range(1, len(reports) + 1))
        assert source_pdf.score.is_monotonic_decreasing and source_pdf.score.min() >= 0


def test_injected_errors_rank_first_and_neighbouring_reports_score_low(spark):
    rng = random.Random(8)
    # Synthetic errors: a report ten times too large, and one with its two counts swapped.
    errors = {("M3", 2018): (700, 300), ("M5", 2021): (30, 70)}

    def generate_rows(labels, overrides):
        return [
            (
                "SUL",
                f"M{municipality}",
                label,
                count * (municipality + 1) * rng.uniform(0.97, 1.03),
                str(year),
            )
            for municipality in range(20)
            for year in range(2016, 2022)
            for label, count in zip(
                labels, overrides.get((f"M{municipality}", year), (70, 30))
            )
        ]

    fuel_df = frame(spark, FUEL.schema, generate_rows(["GASOLINA", "DIESEL"], errors))
    types_df = frame(spark, TYPES.schema, generate_rows(["AUTOMOVEL", "ONIBUS"], {}))
    ranked_df = rank_reports_by_anomaly_score(
        pivot_municipal_sources(fuel_df, types_df)
    ).where("tally = 'fuel'")
    first, second, third = ranked_df.orderBy("position").take(3)
    assert (first.municipio, first.ano, first.reason[:4]) == ("M3", "2018", "size")
    assert (second.municipio, second.ano, second.reason[:3]) == ("M5", "2021", "mix")
    assert third.score < second.score / 5
