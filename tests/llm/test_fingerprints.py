"""Tests for fingerprint sketches, checked against exact shingle sets."""

import random

import pyarrow as pa
import pytest

from fleetmix.llm.fingerprints import (
    SHINGLE_BYTES,
    add_fingerprints,
    format_fingerprint,
    estimate_containment,
    compute_fingerprints,
    merge_sketches_by_key,
    merge_fingerprints,
    estimate_jaccard,
)
from tests.llm.support import make_documents_df, make_edge_case_texts, prose, make_df
from tests.llm.test_words import split


def shingles(text):
    normalized = "".join(f"{word} " for word in split(text)).encode().lower()
    return {
        normalized[i : i + SHINGLE_BYTES]
        for i in range(len(normalized) - SHINGLE_BYTES + 1)
    }


def compute_sketches(texts, scale):
    return [
        row["sketch"]
        for row in compute_fingerprints(pa.array(texts, pa.string()), scale).to_pylist()
    ]


def test_sketch_contains_all_shingle_hashes_below_threshold():
    texts = make_edge_case_texts(random.Random(8))
    full = compute_sketches(texts, 1)
    scaled = compute_sketches(texts, 16)
    assert list(map(len, full)) == [len(shingles(text)) for text in texts]
    assert scaled == [
        [value for value in sketch if 0 <= value < 2**60] for sketch in full
    ]
    assert scaled == [compute_sketches([text], 16)[0] for text in texts]


def test_similarity_estimates_for_unequal_lengths_and_merged_fingerprints(spark):
    rng = random.Random(9)
    small = prose(rng, 1500, "aa")
    other = prose(rng, 1500, "bb")
    large = prose(rng, 200_000, "cc")
    pairs = [
        (small, f"{large} {small}"),
        (f"{small} {other}", f"{small} {large}"),
        (small, large),
    ]
    edge_case_pairs = [(None, ""), ("Ab  c", "ab\nc "), ("ab", "cd"), (None, small)]
    pairs_df = make_df(
        spark,
        "n int, a string, b string",
        [(n, *pair) for n, pair in enumerate(pairs + edge_case_pairs)],
    )
    fingerprints_df = add_fingerprints(
        pairs_df, {"one": "a", "two": "b"}, keep=["n"]
    ).sort("n")
    estimates = fingerprints_df.selectExpr(
        estimate_containment("one", "two"),
        estimate_jaccard("one", "two"),
        f"{format_fingerprint('one')} = {format_fingerprint('two')}",
        estimate_containment("one", merge_fingerprints("two", "one")),
    ).collect()

    for (containment, jaccard, _, merged_containment), pair in zip(estimates, pairs):
        left, right = map(shingles, pair)
        assert containment == pytest.approx(len(left & right) / len(left), abs=0.06)
        assert jaccard == pytest.approx(
            len(left & right) / len(left | right), abs=0.005
        )
        assert merged_containment == 1
    assert [row[:3] for row in estimates[len(pairs) :]] == [(1, 1, True)] * 2 + [
        (0, 0, False)
    ] * 2


def test_merge_by_key_returns_union_of_sketches(spark):
    texts = make_edge_case_texts(random.Random(10))
    fingerprints_df = add_fingerprints(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    assert fingerprints_df.count() == len(texts)
    merged_hashes = [
        row.hash for row in merge_sketches_by_key(fingerprints_df, "doc_id").collect()
    ]
    assert sorted(merged_hashes) == sorted(
        {value for sketch in compute_sketches(texts, 32) for value in sketch}
    )
    assert add_fingerprints(make_documents_df(spark, [])).collect() == []
