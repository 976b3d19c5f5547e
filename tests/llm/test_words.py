"""Tests of vectorized tokenization, shingling and batching against plain Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmix.llm.batches import split_batches
from fleetmix.llm.words import Words, shingle_sets

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\v",
    "\x1c",
    "\xa0",
    "\x00",
    "a",
    "A",
    "é",
    "É",
    "abcdefgh",
    "🚗",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


def split(text):
    return re.findall("[^ \t-\r]+", text or "")


def naive_shingles(text, length):
    tokens = [word.encode().lower() for word in split(text)]
    return {
        tuple(tokens[i : i + length]) for i in range(max(len(tokens) - length + 1, 1))
    } - {()}


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    tokens = [word for text in texts for word in split(text)]
    hashes = words.hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_intersections_match_reference(texts, length):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), length)
    actual = [row.tolist() for row in np.split(hashes, offsets[1:-1])]
    expected = [naive_shingles(text, length) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert [len({*s} & {*actual[0]}) for s in actual] == [
        len(s & expected[0]) for s in expected
    ]


def test_split_batches_splits_by_byte_size_and_preserves_rows():
    texts = ["x" * size for size in (10, 5000, 300, 300, 300, 0, 900)] + [None]
    batches = list(split_batches([pa.record_batch({"text": texts})], "text", 1000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        sum(len(t or "") for t in batch["text"].to_pylist()[:-1]) <= 1000
        for batch in batches
    )
