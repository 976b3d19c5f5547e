"""Tests that sequence packing preserves token IDs and matches best-fit decreasing bin packing."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetmix.llm import queries
from fleetmix.llm.best_fit import best_fit_decreasing
from fleetmix.llm.packing import assemble_sequences, pack_documents
from fleetmix.llm.tables import DOCUMENTS
from fleetmix.llm.tokens import BatchTokenizer, read_tokenizer
from tests.llm.support import make_documents_df, make_edge_case_texts

TEXT_FRAGMENTS = [
    *"  \n\t.,'s7é!×\xa0 　\x85\x1c\x00🚗字",
    "the",
    "'ll",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = read_tokenizer(Path(os.environ["TOKENIZER_DIR"], request.param))
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def naive_pieces():
    tokenizer = Tokenizer.from_str(read_tokenizer())

    def split_into_pieces(text, capacity):
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        starts = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids), capacity),
        ]
        return enumerate(zip(starts, np.split(token_ids, starts[1:])))

    return split_into_pieces


def assert_contiguous_within_capacity(pieces, capacity):
    ordered = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - ordered.length == ordered.offset
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_batch_tokenizer_matches_reference_tokenizer(tokenizers, texts):
    batch_tokenizer, reference_tokenizer = tokenizers
    token_ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [row.tolist() for row in np.split(token_ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 21]))
def test_segment_tree_best_fit_matches_linear_search(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bins, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)


def test_preserves_edge_case_and_duplicate_rows_across_pools(spark, naive_pieces):
    boundary_texts = [" a" * num_tokens for num_tokens in (62, 63, 64, 127, 128)]
    rows = [
        *enumerate(make_edge_case_texts(random.Random(12)) + boundary_texts),
        (None, "x"),
        *[(5, "a copy")] * 900,
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows), capacity=64, pool_bytes=50_000
    )
    pieces = packed_df.toPandas()
    expected = [
        (doc_id, piece_index, start, len(token_ids), token_ids.tobytes())
        for doc_id, text in rows
        for piece_index, (start, token_ids) in naive_pieces(text, 64)
    ]
    actual = pieces.astype(object).where(pieces.notna(), None).iloc[:, :5]
    assert Counter(actual.itertuples(index=False, name=None)) == Counter(expected)
    assert_contiguous_within_capacity(pieces, 64)
    assert (pieces.sequence_id[pieces.doc_id == 5] // 2**32).value_counts().max() < 200

    expected_sequences = (
        pieces.sort_values("offset").groupby("sequence_id").token_ids.agg(b"".join)
    )
    assert dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    ) == dict(expected_sequences)


def test_packs_sample_documents_with_minimal_padding(spark, sample_dir, naive_pieces):
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    expected = [
        (doc.doc_id, piece_index, start, len(token_ids), zlib.crc32(token_ids))
        for doc in pd.read_parquet(DOCUMENTS.path(sample_dir)).itertuples()
        for piece_index, (start, token_ids) in naive_pieces(doc.text, 2048)
    ]
    assert sorted(pieces.iloc[:, :5].itertuples(index=False, name=None)) == sorted(
        expected
    )
    assert_contiguous_within_capacity(pieces, 2048)
    assert pieces.sequence_id.nunique() <= 1.005 * pieces.length.sum() / 2048 + 1
