"""End-to-end tests that each corpus pipeline stage's output propagates to the packed sequences."""

import random

import pytest

import corpus_pipeline
from fleetmix.llm.tables import DOCUMENTS
from fleetmix.operators.lineage import materialize
from tests.llm.support import (
    SYLLABLES,
    apply_random_edits,
    prose,
    make_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    clean_texts = {n: prose(rng, 200, [*SYLLABLES][n % 4]) for n in range(200)}
    passages = [" ".join(clean_texts[n].split()[:60]) for n in (8, 12)]
    invalid_texts = {200: None, 204: "", 208: "404 ... 404", 212: "漢字仮名交じり文"}
    duplicate_texts = {
        216: clean_texts[0],
        220: apply_random_edits(rng, clean_texts[4], 1),
        228: " ".join(passages),
    }
    return (
        clean_texts
        | invalid_texts
        | duplicate_texts
        | {224: f"{prose(rng, 90)}\n{passages[0]}"}
    )


@pytest.fixture(scope="module")
def stages(spark, texts):
    rows = [
        (
            n,
            text,
            [*SYLLABLES][n % 4] if n < 150 else None,
            "rare" if n % 10 == 0 else None,
            -1,
        )
        for n, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS.schema, rows + rows[:1])
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.toPandas())
    return stage_outputs


def test_filters_remove_invalid_and_duplicate_text_and_preserve_clean_documents(
    stages, texts
):
    lang_filtered, docs_deduped, passages_deduped, *_ = stages
    assert sorted(lang_filtered.doc_id) == [0, *range(200), 216, 220, 224, 228]
    assert list(lang_filtered.lang) == [
        [*SYLLABLES][n % 4] for n in lang_filtered.doc_id
    ]
    assert sorted(docs_deduped.doc_id) == [*range(200), 224, 228]
    unique_text = texts[224].split("\n")[0]
    assert dict(zip(passages_deduped.doc_id, passages_deduped.text)) == {
        n: texts[n] for n in range(200)
    } | {224: unique_text}
    assert passages_deduped.n_chars[passages_deduped.doc_id == 224].item() == len(
        unique_text
    )


def test_every_mixed_copy_is_packed(stages):
    *_, passages_deduped, mixed, packed = stages
    assert all(list(stage.columns) == DOCUMENTS.columns for stage in stages[:-1])
    assert (
        set(mixed.text) < set(passages_deduped.text)
        and (mixed.source == "rare").mean() > 0.17
    )
    assert sorted(packed.doc_id[packed.piece == 0]) == sorted(mixed.doc_id)


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).count() == 0
