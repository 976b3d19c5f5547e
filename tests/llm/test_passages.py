"""Tests for passage deduplication, checked against a brute-force index of all word windows."""

import random

import pytest

from fleetmix.llm.passages import remove_repeated_passages
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_texts,
)
from tests.llm.test_words import split


def naive_remove_repeated_passages(rows, window_words):
    def iter_windows(text):
        words = split(text)
        return enumerate(zip(*(words[i:] for i in range(window_words))))

    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for _, window in iter_windows(text):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, window in iter_windows(text)
            if doc_id is not None and first_doc_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_words)
        }
        yield [word for i, word in enumerate(split(text)) if i not in removed_positions]


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_with_short_windows_and_small_vocabulary(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(["ab", "c", "d"], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    rows = list(enumerate(texts + make_edge_case_texts(rng) + [texts[5]] * 200))
    rows += [rows[100], rows[100], (None, texts[0])]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows), window_words=8)
        .toArrow()
        .to_pylist()
    )

    text_by_id = dict(rows)
    expected_by_id = dict(
        zip((row[0] for row in rows), naive_remove_repeated_passages(rows, 8))
    )
    assert len(result) == len(rows)
    for row in result:
        original_text = text_by_id[row["doc_id"]]
        expected_words = expected_by_id[row["doc_id"]]
        assert split(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(split(original_text)),
            row["n_words"] - len(expected_words),
        )
        assert (
            sum(span["end"] - span["start"] for span in row["removed_spans"])
            == row["n_removed"]
        )
        assert row["n_removed"] or row["text"] == original_text
        assert all(row[name] == f"my {name}" for name in CONFLICTING_COLUMNS)


def test_preserves_whitespace_and_repeats_within_a_document(spark):
    rows = [
        (1, "a b c"),
        (2, "x\ty\n\na  b c\nz  z a b c"),
        (3, "a b c"),
        (4, "p q r p q r"),
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, rows), window_words=3
    ).sort("doc_id")
    texts, spans = zip(*result.select("text", "removed_spans").collect())
    assert texts == ("a b c", "x\ty\n\nz  z", "", "p q r p q r")
    assert spans == ([], [(2, 5), (7, 10)], [(0, 3)], [])
