"""Tests for the language and toxicity classifiers on unseen data."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fleetmix.llm import queries
from fleetmix.llm.language import (
    fit_language_model,
    identify_language,
    presence_vectors,
)
from fleetmix.llm.tables import DOCUMENTS, LABELS
from fleetmix.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    iter_subword_buckets,
)
from fleetmix.llm.training import sample_per_label
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    prose,
    make_df,
    words,
    write_corpus,
)
from tests.support.compare import as_tuples, assert_same_rows

# Made-up words used in place of real insults.
TOXIC_WORDS = ["blaggard", "scumwig", "muckspout"]


def rude_prose(rng, count, vocabulary=TOXIC_WORDS):
    tokens = words(rng, count) + rng.choices(vocabulary, k=max(3, count // 30))
    return " ".join(rng.sample(tokens, len(tokens)))


def collect_sorted_by_id(df, *columns):
    return [row[1:] for row in sorted(as_tuples(df.select("doc_id", *columns)))]


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["The cat, the HAT!", "that hat", "über", None, "--"]
    normalized = [
        re.sub(r"[ ,!-]+", " ", f" {text or ''} ".lower()).encode() for text in texts
    ]
    ngram_sets = [
        {t[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t) - n + 1)} - {b" "}
        for t in normalized
    ]
    expected = [
        [len(a & b) / max(len(a) * len(b), 1) ** 0.5 for b in ngram_sets]
        for a in ngram_sets
    ]
    vectors, _ = presence_vectors(pa.array(texts))
    np.testing.assert_allclose(vectors @ vectors.T, expected, atol=1e-6)


@pytest.mark.parametrize("section_bytes", [1, 7, 300])
def test_features_are_independent_of_section_size(monkeypatch, section_bytes):
    def compute_features():
        pair_counts = Counter(
            pair for section in iter_subword_buckets(texts) for pair in zip(*section)
        )
        return pair_counts, *(array.tolist() for array in presence_vectors(texts))

    texts = pa.array(
        [prose(random.Random(1), 200, "bb"), None, "a", "", "x" * 40, "b, c"]
    )
    expected = compute_features()
    monkeypatch.setattr("fleetmix.llm.ngrams.SECTION_BYTES", section_bytes)
    assert compute_features() == expected


def test_identifies_language_of_unseen_edge_case_and_long_texts(spark):
    rng = random.Random(6)
    examples = [
        (prose(rng, rng.randint(5, 80), lang), lang) for lang in [*SYLLABLES] * 60
    ]
    examples += [(None, "aa"), ("12", "zz"), (prose(rng, 9), None), *[examples[0]] * 50]
    model = fit_language_model(
        make_df(spark, "text string, lang string", examples), 40, 32
    )
    assert model.languages == tuple(SYLLABLES)

    labelled = [
        (prose(rng, size, lang), lang) for lang in SYLLABLES for size in (6, 50, 40_000)
    ]
    labelled.append((f"{'1 ' * 100_000}{prose(rng, 30, 'dd')}", "dd"))
    blank_texts = [None, "", " 12 ?! ", "🚗"]
    unknown_lang_text = "漢字仮名交じり文"
    docs_df = make_documents_df(
        spark,
        enumerate([*(text for text, _ in labelled), *blank_texts, unknown_lang_text]),
    )
    predictions = collect_sorted_by_id(
        identify_language(docs_df, model), "lang_pred", "score"
    )
    assert [lang for lang, score in predictions[: len(labelled)] if score > 0.5] == [
        row[1] for row in labelled
    ]
    assert predictions[len(labelled) : -1] == [("und", 0.0)] * len(blank_texts)
    assert predictions[-1][0] in SYLLABLES and predictions[-1][1] < 0.3


def test_toxicity_scoring_handles_misspellings_and_edge_cases(spark):
    rng = random.Random(7)
    texts = [
        (rude_prose if n % 5 == 0 else prose)(rng, rng.randint(20, 300))
        for n in range(500)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(501)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = make_df(spark, "doc_id bigint, toxic int", label_rows)
    model = fit_toxicity_model(
        make_documents_df(spark, enumerate([*texts, None])), labels_df
    )

    toxic_texts = [
        rude_prose(rng, 120, ["BLAGGARDS!", "skumwig", "muckspoutt"]) for _ in range(5)
    ]
    toxic_texts.append(f"{prose(rng, 30_000)} {' '.join(TOXIC_WORDS * 400)}")
    clean_texts = [None, "", "?", prose(rng, 5), prose(rng, 30_000)]
    scores = collect_sorted_by_id(
        score_toxicity(
            make_documents_df(spark, enumerate(toxic_texts + clean_texts)), model
        ),
        "score",
    )
    assert [score >= 0.7 for (score,) in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)


def test_models_fitted_on_empty_data_return_default_predictions(spark):
    docs_df = make_documents_df(spark, [(1, "some text"), (1, "some text")])
    empty_df = make_df(spark, "doc_id bigint, text string, lang string, toxic int", [])
    assert (
        collect_sorted_by_id(
            score_toxicity(docs_df, fit_toxicity_model(docs_df, empty_df)), "score"
        )
        == [(0.5,)] * 2
    )
    assert (
        collect_sorted_by_id(
            identify_language(docs_df, fit_language_model(empty_df)), "lang_pred"
        )
        == [("und",)] * 2
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    result = queries.document_languages(spark, sample_dir).where("held_out").toPandas()
    joined = result.merge(pd.read_parquet(DOCUMENTS.path(sample_dir)))
    assert len(joined) > 300 and (joined.lang_pred == joined.lang).mean() >= 0.99


def test_held_out_toxicity_is_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result = queries.toxicity_scores(spark, sample_dir).toPandas()
    joined = result.merge(pd.read_parquet(LABELS.path(sample_dir)))
    held_out = joined[joined.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.7
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.02

    flipped_labels = joined.assign(toxic=joined.toxic ^ joined.held_out)[
        LABELS.columns
    ].astype(int)
    tables = {
        DOCUMENTS: pd.read_parquet(DOCUMENTS.path(sample_dir)),
        LABELS: flipped_labels,
    }
    flipped_dir = write_corpus(
        tmp_path, {table: pdf.to_numpy().tolist() for table, pdf in tables.items()}
    )
    assert_same_rows(
        queries.toxicity_scores(spark, flipped_dir), result.itertuples(index=False)
    )


@pytest.mark.usefixtures("as_if_large")
def test_samples_are_bounded_per_label_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'rare' WHEN id > 9 THEN 'hot' END k"
    )
    sample_a, sample_b = (
        as_tuples(sample_per_label(df.repartition(n), "k", "id", 100)) for n in (2, 5)
    )
    assert sorted(sample_a) == sorted(sample_b)
    assert [
        sum(row[0] == label for row in sample_a) for label in ("rare", "hot", None)
    ] == [7, 100, 0]
