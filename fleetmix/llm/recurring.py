"""Find word windows that repeat across documents, without shuffling every window.

A window's *anchor* is the minimum hash of its shorter word n-grams, so equal windows have equal
anchors (winnowing: Schleimer, Wilkerson and Aiken, SIGMOD 2003). Consecutive windows with the same
anchor form an *anchored span*. Three stages follow, each handling what the last left unresolved:

1. Spans whose anchor occurs in no other document cannot repeat, and are dropped.
2. Spans that occur in full in an earlier document are confirmed, which resolves all exact copies.
3. Only the first occurrences of distinct spans that share an anchor are compared window by window.

Each stage is a partial aggregation and a lookup, so a passage may occur in any number of documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, aliased_exprs, window_clause
from fleetmix.llm.arrays import (
    lengths_to_bounds,
    change_mask,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
    rolling_hashes,
    rolling_min,
    splitmix64_mix,
)
from fleetmix.llm.batches import Columns, map_batches
from fleetmix.llm.words import Words
from fleetmix.operators.joins import shuffle_lookup_join
from fleetmix.operators.lineage import (
    discard,
    retain_materialized,
    materialize,
    materialize_with_metrics,
)
from fleetmix.sources.paths import scratch_scope

# A span consists of `windows` consecutive windows, beginning at word position `start`.
_SPAN_SCHEMA = "doc_id bigint, start int, windows int, digest bigint"


def find_repeated_phrases(docs: DataFrame, window_words: int) -> DataFrame:
    """Return, per `doc_id`, the `phrases` from earlier documents that cover all its repeated text.

    Each phrase is one window, stored as a struct of `origin_id` and `phrase`. Documents with no
    repeated text are omitted.
    """
    docs = docs.select("doc_id", "text").dropna()
    with scratch_scope():
        spans = _find_spans_with_shared_anchor(docs, window_words)
        first_spans = materialize(_find_first_occurrences(spans))
        origin_docs = _origins(docs, first_spans)
        windows = materialize(
            map_batches(
                origin_docs, lambda b: _extract_windows(b, window_words), _SPAN_SCHEMA
            )
        )
        duplicate_spans = _find_later_occurrences(spans, first_spans).unionByName(
            _find_later_occurrences(windows, _find_first_occurrences(windows))
        )
        covering_windows = retain_materialized(
            materialize(
                _select_covering_windows(
                    _merge_adjacent_spans(duplicate_spans), window_words
                )
            )
        )
        phrases = materialize_with_metrics(
            _fetch_phrase_texts(origin_docs, covering_windows, window_words)
        )
        retain_materialized(phrases.frame)
    doc_phrases = shuffle_lookup_join(
        covering_windows, phrases, ["origin_id", "start"], "inner"
    )
    return doc_phrases.groupBy("doc_id").agg(
        *aliased_exprs(phrases="collect_list(struct(origin_id, phrase))")
    )


def _find_spans_with_shared_anchor(docs: DataFrame, window_words: int) -> DataFrame:
    """Return the spans whose anchor occurs in more than one document.

    `varied` is true when the spans with that anchor have more than one distinct digest.
    """
    extracted_spans = map_batches(
        docs,
        lambda b: _extract_anchored_spans(b, window_words),
        f"{_SPAN_SCHEMA}, anchor bigint",
    )
    spans = materialize(extracted_spans)
    anchors = spans.groupBy("anchor").agg(
        *aliased_exprs(
            shared="min(doc_id) < max(doc_id)", varied="min(digest) < max(digest)"
        )
    )
    shared_spans = shuffle_lookup_join(
        spans, anchors.filter("shared").drop("shared"), ["anchor"], "inner"
    )
    result = materialize(shared_spans.drop("anchor"))
    discard(spans)
    return result


def _find_first_occurrences(spans: DataFrame) -> DataFrame:
    other_columns = ", ".join(spans.drop("doc_id", "digest").columns)
    return spans.groupBy("digest").agg(
        *aliased_exprs(
            first=f"min(struct(doc_id, {other_columns}))", last_id="max(doc_id)"
        )
    )


def _origins(docs: DataFrame, first_spans: DataFrame) -> DataFrame:
    """Return the documents in which a span first occurs, listing the `varied` ones in `spans`."""
    varied_spans_agg = aliased_exprs(
        spans="collect_list(struct(start, windows)) FILTER (WHERE varied)"
    )
    spans_by_doc = (
        first_spans.select("first.*").groupBy("doc_id").agg(*varied_spans_agg)
    )
    return materialize(docs.join(spans_by_doc.hint("merge"), "doc_id"))


def _find_later_occurrences(
    spans: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the spans that also occur in an earlier document.

    `start` and `end` are positions in the origin document. Adding `shift` gives the positions in
    the later document.
    """
    repeated_digests = first_occurrences.filter("first.doc_id < last_id").select(
        "digest", *aliased_exprs(origin_id="first.doc_id", origin_start="first.start")
    )
    duplicate_spans = shuffle_lookup_join(
        spans, repeated_digests, ["digest"], "inner"
    ).filter("origin_id < doc_id")
    position_columns = aliased_exprs(
        shift="start - origin_start", start="origin_start", end="origin_start + windows"
    )
    return duplicate_spans.select("doc_id", "origin_id", *position_columns)


def _merge_adjacent_spans(duplicate_spans: DataFrame) -> DataFrame:
    """Merge spans that are adjacent in both a document and its origin into passages."""
    partition_keys = ["doc_id", "origin_id", "shift"]
    over_clause = window_clause(partition_keys, ["start"])
    with_breaks = with_columns(
        duplicate_spans, is_break=f"NOT start <=> lag(end) {over_clause}"
    )
    with_passage_ids = with_columns(
        with_breaks, passage=f"count_if(is_break) {over_clause}"
    )
    return with_passage_ids.groupBy(*partition_keys, "passage").agg(
        *aliased_exprs(first="min(start)", last="max(end) - 1")
    )


def _select_covering_windows(passages: DataFrame, window_words: int) -> DataFrame:
    """Select each passage's first and last windows, plus the grid-aligned windows between them.

    The grid uses positions in the origin document, so all copies of a passage share those windows.
    """
    grid_expr = f"sequence(first - first % {window_words}, last + {window_words - 1}, {window_words})"
    starts_expr = (
        f"explode(transform({grid_expr}, at -> least(greatest(at, first), last)))"
    )
    return passages.select(
        "doc_id", "origin_id", *aliased_exprs(start=starts_expr)
    ).distinct()


def _fetch_phrase_texts(
    origin_docs: DataFrame, covering_windows: DataFrame, window_words: int
) -> DataFrame:
    starts_by_origin = covering_windows.groupBy(*aliased_exprs(doc_id="origin_id")).agg(
        *aliased_exprs(starts="collect_set(start)")
    )
    return map_batches(
        origin_docs.drop("spans").join(starts_by_origin.hint("merge"), "doc_id"),
        lambda batch: _extract_phrases(batch, window_words),
        "origin_id bigint, start int, phrase string",
    )


def _extract_anchored_spans(batch: pa.RecordBatch, window_words: int) -> Columns:
    words = Words.of(batch["text"])
    hashes = words.hashes()
    anchor_words = max(window_words // 3, 1)
    window_counts = np.maximum(words.counts - window_words + 1, 0)
    positions = concat_ranges(words.bounds[:-1], window_counts)
    rows = bounds_to_row_indices(lengths_to_bounds(window_counts))
    anchors = rolling_min(
        rolling_hashes(hashes, anchor_words), window_words - anchor_words + 1
    )

    span_starts = np.flatnonzero(change_mask(rows, anchors[positions]))
    bounds = np.append(span_starts, len(positions))
    offsets_in_span = concat_ranges(np.zeros_like(span_starts), np.diff(bounds)).view(
        np.uint64
    )
    digests = row_sums(
        splitmix64_mix(
            rolling_hashes(hashes, window_words)[positions] + offsets_in_span
        ),
        bounds,
    )
    return (
        batch["doc_id"].take(rows[span_starts]),
        positions[span_starts] - words.bounds[rows[span_starts]],
        np.diff(bounds),
        digests.view(np.int64),
        anchors[positions[span_starts]].view(np.int64),
    )


def _extract_windows(batch: pa.RecordBatch, window_words: int) -> Columns:
    words = Words.of(batch["text"])
    span_starts, window_counts = (
        field.to_numpy() for field in batch["spans"].flatten().flatten()
    )
    rows = np.repeat(batch["spans"].value_parent_indices().to_numpy(), window_counts)
    rows, starts = _filter_in_bounds_windows(
        words, rows, concat_ranges(span_starts, window_counts), window_words
    )
    digests = rolling_hashes(words.hashes(), window_words)[words.bounds[rows] + starts]
    return (
        batch["doc_id"].take(rows),
        starts,
        np.ones_like(starts),
        digests.view(np.int64),
    )


def _extract_phrases(batch: pa.RecordBatch, window_words: int) -> Columns:
    words = Words.of(batch["text"])
    requested_starts = batch["starts"]
    rows, starts = _filter_in_bounds_windows(
        words,
        requested_starts.value_parent_indices().to_numpy(),
        requested_starts.flatten().to_numpy(),
        window_words,
    )
    positions = (words.bounds[rows] + starts).tolist()
    phrases = pa.array(
        [words.text_between(pos, pos + window_words) for pos in positions], pa.binary()
    )
    return batch["doc_id"].take(rows), starts, phrases.view(pa.string())


def _filter_in_bounds_windows(
    words: Words, rows: np.ndarray, starts: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop windows that overrun their text, which only happens if different texts share an id."""
    in_bounds = starts + window_words <= words.counts[rows]
    return rows[in_bounds], starts[in_bounds]
