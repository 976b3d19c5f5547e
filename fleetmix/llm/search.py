"""Exact top-k inner product search with term-at-a-time scoring.

Vectors are sparse rows with an `id`, distinct integer `terms` and integer `weights`. The queries
and corpus are partitioned into blocks of bounded size. Each task builds an inverted index for one
corpus block, scatters its postings into dense score arrays for one query block, and keeps each
query's top matches. Spark then merges the per-block results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, aliased_exprs, window_clause
from fleetmix.llm.arrays import (
    lengths_to_bounds,
    change_mask,
    bounds_to_row_indices,
    row_sums,
)
from fleetmix.llm.batches import arrow_schema, to_record_batch
from fleetmix.operators.partitioning import repartition_by_keys

_MATCH_SCHEMA = "query_id bigint, id bigint, score bigint"
_SCORES_PER_CHUNK = 2**18

# For terms in more than this fraction of a block's rows, a dense add is cheaper than a scatter.
_DENSE_POSTING_THRESHOLD = 0.05


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Convert `vec_id` and `embedding` to sparse rows, mapping component x to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors may
    differ in length; missing components are treated as zero.
    """
    is_finite_expr = (
        "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    )
    dense_vectors = embeddings.filter(
        f"vec_id IS NOT NULL AND {is_finite_expr}"
    ).select(
        *aliased_exprs(
            id="bigint(vec_id)",
            dense=f"transform(embedding, x -> floor({scale} * double(x)))",
        )
    )
    terms_expr = "array_compact(transform(dense, (x, term) -> IF(x != 0, term, NULL)))"
    return dense_vectors.select(
        "id", *aliased_exprs(terms=terms_expr, weights="array_remove(dense, 0L)")
    )


def find_top_k_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    query_block: int = 4096,
    corpus_block: int = 8192,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, `id` and `score`.

    Every corpus row is a candidate, even if its score is zero or negative. If `exclude_self` is
    set, the row with the query's id is skipped. Ties are broken by the smaller id. Rows are
    deduplicated by id, and rows with a null column are dropped. Scores are clipped to int64.
    """
    queries, corpus = (
        df.select("id", "terms", "weights").dropna() for df in (queries, corpus)
    )
    num_query_blocks = queries.count() // query_block + 1
    num_corpus_blocks = corpus.count() // corpus_block + 1
    schema = arrow_schema(_MATCH_SCHEMA)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        tile_columns = {
            block_col: f"int(pmod(xxhash64(id), {num_blocks}))",
            replica_col: f"explode(sequence(0, {num_replicas - 1}))",
        }
        return repartition_by_keys(
            with_columns(df, **tile_columns), "across", "down"
        ).groupBy("across", "down")

    def search_tile(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        match_chunks = _search_block(
            _SparseRows.of(query_table), _SparseRows.of(corpus_table), k, exclude_self
        )
        return pa.Table.from_batches(
            [to_record_batch(chunk, schema) for chunk in match_chunks], schema
        )

    query_tiles = group_by_tile(
        queries, "across", num_query_blocks, "down", num_corpus_blocks
    )
    corpus_tiles = group_by_tile(
        corpus, "down", num_corpus_blocks, "across", num_query_blocks
    )
    tile_matches = query_tiles.cogroup(corpus_tiles).applyInArrow(
        search_tile, _MATCH_SCHEMA
    )
    ranked = with_columns(
        tile_matches,
        rank=f"row_number() {window_clause(['query_id'], ['score DESC', 'id'])}",
    )
    return ranked.filter(f"rank <= {k}").select("query_id", "rank", "id", "score")


@dataclass(frozen=True)
class _SparseRows:
    """Sparse vectors in CSR layout, deduplicated and sorted by id."""

    ids: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_SparseRows":
        ids, first_indices = np.unique(table["id"].to_numpy(), return_index=True)
        terms, weights = (
            table[name].combine_chunks().take(first_indices)
            for name in ("terms", "weights")
        )
        bounds = lengths_to_bounds(terms.value_lengths().to_numpy())
        return cls(
            ids, terms.flatten().to_numpy(), weights.flatten().to_numpy(), bounds
        )

    def slice(self, start: int, count: int) -> "_SparseRows":
        bounds = self.bounds[start : start + count + 1]
        value_slice = slice(bounds[0], bounds[-1])
        ids = self.ids[start : start + count]
        return _SparseRows(
            ids, self.terms[value_slice], self.weights[value_slice], bounds - bounds[0]
        )

    def largest_norm(self) -> float:
        return np.sqrt(
            row_sums(self.weights.astype(float) ** 2, self.bounds).max(initial=1)
        )

    def postings(self, dtype: type) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Return an iterator of (term, row indices, weights), with one entry per distinct term."""
        order = np.argsort(self.terms, kind="stable")
        terms = self.terms[order]
        term_starts = np.flatnonzero(change_mask(terms))
        rows = np.split(bounds_to_row_indices(self.bounds)[order], term_starts[1:])
        weights = np.split(self.weights[order].astype(dtype), term_starts[1:])
        return zip(terms[term_starts].tolist(), rows, weights)


def _search_block(
    queries: _SparseRows, corpus: _SparseRows, k: int, exclude_self: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    corpus_size = len(corpus.ids)
    if not corpus_size:
        return
    dtype = _select_score_dtype(queries.largest_norm() * corpus.largest_norm())
    inverted_index = {
        term: _build_posting_list(rows, weights, corpus_size)
        for term, rows, weights in corpus.postings(dtype)
    }
    chunk_size = _SCORES_PER_CHUNK // corpus_size + 1
    for start in range(0, len(queries.ids), chunk_size):
        query_chunk = queries.slice(start, chunk_size)
        scores = np.zeros((len(query_chunk.ids), corpus_size), dtype)
        for term, query_rows, query_weights in query_chunk.postings(dtype):
            if term in inverted_index:
                corpus_rows, weights = inverted_index[term]
                score_indices = (
                    query_rows
                    if corpus_rows is None
                    else np.ix_(query_rows, corpus_rows)
                )
                scores[score_indices] += query_weights[:, None] * weights
        if dtype is object:
            scores = scores.clip(-(2**63), 2**63 - 1).astype(np.int64)
        rows, columns = _top_k_indices(scores, k + exclude_self)
        if exclude_self:
            is_not_self = query_chunk.ids[rows] != corpus.ids[columns]
            rows, columns = rows[is_not_self], columns[is_not_self]
        yield query_chunk.ids[rows], corpus.ids[columns], scores[rows, columns]


def _select_score_dtype(max_score: float) -> type:
    """Return the narrowest dtype that holds `max_score`. Narrow dtypes are much faster to sum."""
    safe_dtypes = (
        dtype
        for dtype in (np.int16, np.int32, np.int64)
        if max_score < 0.99 * np.iinfo(dtype).max
    )
    return next(safe_dtypes, object)


def _build_posting_list(
    rows: np.ndarray, weights: np.ndarray, corpus_size: int
) -> tuple[np.ndarray | None, np.ndarray]:
    if len(rows) <= _DENSE_POSTING_THRESHOLD * corpus_size:
        return rows, weights
    dense_weights = np.zeros(corpus_size, weights.dtype)
    dense_weights[rows] = weights
    return None, dense_weights


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top `k` scores, ties to the smaller column."""
    kth = max(scores.shape[1] - k, 0)
    rows, columns = np.nonzero(scores >= np.partition(scores, kth, axis=1)[:, [kth]])
    order = np.lexsort((~scores[rows, columns], rows))
    within_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[within_k], columns[order][within_k]
