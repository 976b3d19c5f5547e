"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed with best-fit
decreasing. A pool holds thousands of sequences and has the same length distribution as the corpus,
so apart from its last sequence it packs as tightly as the whole corpus would.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.llm.arrays import (
    lengths_to_bounds,
    from_binary_array,
    concat_ranges,
    bounds_to_row_indices,
    to_binary_array,
)
from fleetmix.llm.batches import Columns, arrow_schema, to_record_batch, split_batches
from fleetmix.llm.best_fit import best_fit_decreasing
from fleetmix.llm.tokens import BatchTokenizer, read_tokenizer

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_SALTED_PIECE_SCHEMA = f"{_PIECE_SCHEMA}, salt bigint"
_PACKED_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
_BATCH_BYTES = 2**21
_SEQUENCES_PER_POOL = 2**32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
    pool_bytes: int = 2**24,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each `text` is tokenised and terminated with `eos_token_id`. Documents longer than `capacity`
    are split into pieces of `capacity` tokens, except that the first piece may be shorter. Each row
    has the `doc_id`, the zero-based `piece` index, the piece's `start` in the document, its
    `length` and `token_ids` (little-endian uint32), its `sequence_id` and its `offset` in that
    sequence. Pieces are contiguous within a sequence, but sequence ids are not consecutive.

    A null or empty text produces one piece containing only `eos_token_id`. Every input row is a
    separate document, even if its id is null or duplicated. Each pool covers about `pool_bytes` of
    text, which bounds task memory.
    """
    docs = docs.select(docs["doc_id"].cast("bigint"), "text")
    tokenizer_definition = read_tokenizer(tokenizer_path)
    (estimated_bytes,) = docs.selectExpr(
        "sum(coalesce(octet_length(text), 0) + 64L)"
    ).first()
    num_pools = (estimated_bytes or 0) // pool_bytes + 1
    salted_schema = arrow_schema(_SALTED_PIECE_SCHEMA)
    packed_schema = arrow_schema(_PACKED_SCHEMA)

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer, seen_counts = None, Counter()
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_definition)
            rows, *piece_columns = _split_into_pieces(
                *tokenizer.encode(batch["text"]), capacity, eos_token_id
            )
            salts = _compute_salts(batch["content"].to_pylist(), seen_counts)
            yield to_record_batch(
                [batch["doc_id"].take(rows), *piece_columns, salts[rows]], salted_schema
            )

    def pack_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = _pack_pool(pa.Table.from_batches(batches), capacity)
        for batch in split_batches(packed.to_batches(), "token_ids", _BATCH_BYTES):
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                "token_ids": _widen_token_ids(batch)
            }
            yield to_record_batch(
                [columns[name] for name in packed_schema.names], packed_schema
            )

    pieces = with_columns(docs, content="xxhash64(doc_id, text)").mapInArrow(
        tokenise_and_split, _SALTED_PIECE_SCHEMA
    )
    pooled_pieces = with_columns(
        pieces, pool=f"pmod(xxhash64(salt, piece), {num_pools})"
    )
    return pooled_pieces.groupBy("pool").applyInArrow(pack_pieces, _PACKED_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`: `token_ids`, `doc_ids` and `lengths`."""
    sorted_pieces_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, token_ids)))"
    )
    concat_tokens_expr = (
        "aggregate(pieces.token_ids, X'', (before, ids) -> concat(before, ids))"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        *aliased_exprs(pieces=sorted_pieces_expr)
    )
    columns = aliased_exprs(
        token_ids=concat_tokens_expr, doc_ids="pieces.doc_id", lengths="pieces.length"
    )
    return sequences.select("sequence_id", *columns)


def _split_into_pieces(
    token_ids: np.ndarray, bounds: np.ndarray, capacity: int, eos_token_id: int
) -> Columns:
    """Return each piece's row, index, start, length and token ids.

    Token ids keep a narrow dtype to reduce shuffle size.
    """
    narrow_dtype = np.promote_types(token_ids.dtype, np.min_scalar_type(eos_token_id))
    ids_with_eos = np.insert(token_ids.astype(narrow_dtype), bounds[1:], eos_token_id)
    doc_lengths = np.diff(bounds) + 1
    piece_counts = -(-doc_lengths // capacity)
    rows = bounds_to_row_indices(lengths_to_bounds(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    return (
        rows,
        piece_indices,
        ends - lengths,
        lengths,
        to_binary_array(ids_with_eos, lengths_to_bounds(lengths)),
    )


def _compute_salts(content_hashes: list[int], seen_counts: Counter) -> np.ndarray:
    """Return salts that distinguish duplicate rows, even if a task retry reorders its input."""
    partition_id = TaskContext.get().partitionId()
    salts = []
    for content_hash in content_hashes:
        salts.append(content_hash ^ (partition_id << 32 | seen_counts[content_hash]))
        seen_counts[content_hash] += 1
    return np.array(salts, np.int64)


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    order = np.lexsort((pool["piece"].to_numpy(), pool["salt"].to_numpy()))
    bins, offsets = np.zeros((2, len(order)), np.int64)
    bins[order], offsets[order] = best_fit_decreasing(
        pool["length"].to_numpy()[order], capacity
    )
    sequence_ids = pool["pool"].to_numpy() * _SEQUENCES_PER_POOL + bins
    return pool.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )


def _widen_token_ids(pieces: pa.RecordBatch) -> pa.Array:
    data, _ = from_binary_array(pieces["token_ids"])
    bounds = lengths_to_bounds(pieces["length"].to_numpy())
    return to_binary_array(
        data.view(f"<u{len(data) // bounds[-1]}").astype("<u4"), bounds
    )
