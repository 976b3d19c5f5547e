"""Tests for top-k search, checked against brute-force inner products."""

import random

import pytest

from fleetmix.llm.search import find_top_k_matches
from tests.llm.support import make_df, with_conflicting_columns
from tests.support.compare import assert_same_rows

SPARSE_VECTOR_SCHEMA = "id bigint, terms array<int>, weights array<bigint>"


def naive_top_k_matches(queries, corpus, k, exclude_own):
    for query_id, query_vector in queries.items():
        inner_products = {
            doc_id: sum(
                weight * vector.get(term, 0) for term, weight in query_vector.items()
            )
            for doc_id, vector in corpus.items()
            if not (exclude_own and doc_id == query_id)
        }
        scores = {
            doc_id: max(-(2**63), min(score, 2**63 - 1))
            for doc_id, score in inner_products.items()
        }
        top_ids = sorted(scores, key=lambda doc_id: (-scores[doc_id], doc_id))[:k]
        yield from (
            (query_id, rank, doc_id, scores[doc_id])
            for rank, doc_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize(
    ("largest", "k", "exclude_own"),
    [(2, 7, True), (1000, 999, True), (10**8, 3, False), (10**12, 5, True)],
)
def test_blockwise_search_matches_brute_force_ranking(spark, largest, k, exclude_own):
    rng = random.Random(largest)

    def make_random_vector():
        terms = {int(rng.paretovariate(0.5)) % 500 for _ in range(rng.randint(0, 12))}
        return {term: rng.randint(-largest, largest) for term in terms}

    def make_vectors_df(vectors):
        rows = [
            (vector_id, list(vector), list(vector.values()))
            for vector_id, vector in vectors.items()
        ]
        edge_case_rows = [*rows[:3], (None, [1], [1]), (-1, None, None)]
        return with_conflicting_columns(
            make_df(spark, SPARSE_VECTOR_SCHEMA, rows + edge_case_rows)
        )

    corpus = dict(
        enumerate(
            [make_random_vector() for _ in range(300)] + [make_random_vector()] * 150
        )
    )
    queries = {n: corpus[n] for n in range(0, 450, 15)}
    matches_df = find_top_k_matches(
        make_vectors_df(queries),
        make_vectors_df(corpus),
        k,
        exclude_own,
        query_block=12,
        corpus_block=128,
    )
    assert_same_rows(matches_df, naive_top_k_matches(queries, corpus, k, exclude_own))


def test_returns_no_matches_without_queries_or_candidates(spark):
    single_row_df = make_df(spark, SPARSE_VECTOR_SCHEMA, [(1, [1], [1])])
    empty_df = make_df(spark, SPARSE_VECTOR_SCHEMA, [])
    assert [
        find_top_k_matches(*inputs, 3).count()
        for inputs in [
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, single_row_df),
        ]
    ] == [0] * 3
