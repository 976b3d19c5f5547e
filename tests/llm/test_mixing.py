"""Tests for source mixing by Poisson resampling, checked against the exact distribution."""

import math
from collections import Counter

import numpy as np
import pytest

from fleetmix.llm.mixing import mix_sources, compute_sampling_rates
from fleetmix.llm.training import uniform
from tests.llm.support import make_df, with_conflicting_columns
from tests.support.compare import as_tuples, assert_same_rows
from tests.support.plans import get_physical_plan

SOURCE_EXPR = """CASE WHEN id < 4 THEN 'tiny' WHEN id < 1000 THEN NULL
    WHEN id < 2000 THEN 'off' ELSE 'hot' END"""
WEIGHTS = {"tiny": 2, None: 1, "hot": 1, "absent": 5}


@pytest.fixture
def docs(spark):
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{SOURCE_EXPR} AS source"
    )


def poisson_quantile(probability, rate):
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


@pytest.mark.usefixtures("as_if_large")
def test_copy_counts_match_poisson_quantiles_and_source_weights(docs):
    mixed = mix_sources(
        with_conflicting_columns(docs), WEIGHTS, epochs=4, seed=3
    ).toPandas()
    rates = {"tiny": 20_000 / 4, None: 10_000 / 996, "hot": 10_000 / 8000}
    draws = as_tuples(docs.selectExpr("doc_id", "source", uniform("3L", "doc_id")))
    expected = {
        doc_id: poisson_quantile(draw, rates[source])
        for doc_id, source, draw in draws
        if source in rates
    }
    assert Counter(mixed.doc_id) == Counter(expected)
    assert (
        mixed.groupby("doc_id")["copy"].nunique() == mixed.groupby("doc_id").size()
    ).all()
    shares = mixed.source.fillna("none").value_counts(normalize=True).to_dict()
    assert shares == pytest.approx({"tiny": 0.5, "none": 0.25, "hot": 0.25}, abs=0.01)
    assert (mixed["rate"] == "my rate").all()


def test_order_is_shuffled_and_independent_of_partitioning(docs):
    rows_a, rows_b = (as_tuples(mix_sources(docs.repartition(n))) for n in (1, 7))
    assert rows_a == rows_b
    assert abs(np.corrcoef([row[0] for row in rows_a], range(len(rows_a)))[0, 1]) < 0.05


def test_default_shares_are_proportional_to_square_root_of_size(spark):
    rows = [
        (1, "x" * 9, "a"),
        (2, "x", None),
        (3, None, None),
        (4, "", "empty"),
        (5, None, "void"),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    assert_same_rows(
        compute_sampling_rates(docs_df), [("a", 9, 0.75, 7.5 / 9), (None, 1, 0.25, 2.5)]
    )


def test_samples_duplicate_rows_and_rows_with_null_ids(spark):
    rows = [(1, "a", "s"), (1, "a", "s"), (None, "b" * 100_000, "s"), (None, None, "s")]
    docs_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    copy_counts = Counter(
        as_tuples(mix_sources(docs_df, epochs=50).select(*docs_df.columns))
    )
    assert copy_counts.keys() == set(rows) and copy_counts[rows[0]] % 2 == 0


def test_no_python_runs_on_executors(docs):
    assert not any(
        keyword in get_physical_plan(mix_sources(docs, WEIGHTS))
        for keyword in ("Python", "Arrow", "RDD")
    )


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"hot": -1})
