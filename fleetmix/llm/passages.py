"""Remove passages duplicated from earlier documents, using sharded Aho-Corasick automata.

The `recurring` module finds repeated phrases and routes each to the documents that may contain it.
Each shard of documents then compiles its phrases into an automaton and scans its documents with it.
No automaton holds the phrases of the whole corpus, and each document is scanned by only one
automaton, so the work scales linearly with corpus size.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetmix.llm.batches import (
    Columns,
    map_batches,
    columns_except,
    pack_struct,
    unpack_struct,
)
from fleetmix.llm.recurring import find_repeated_phrases
from fleetmix.llm.words import Words

_ADDED_COLUMNS_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start bigint, end bigint>>"
)

# The automaton scans a node's edges linearly, so words are hashed to a small alphabet.
_ALPHABET_SIZE = 32


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove from each `text` the words in any window that also occurs under a smaller `doc_id`.

    A window is `window_words` consecutive words, matched exactly against the input texts. Repeats
    within a single document are kept. Every row is returned, with the input word count `n_words`,
    `n_removed`, and `removed_spans` as half-open ranges of word positions. Whitespace is preserved
    in the remaining text.

    Null and empty texts, and texts shorter than a window, are unchanged. Rows with a null id are
    unchanged and excluded from matching. A text with all its words removed becomes empty. Duplicate
    rows are treated as one document and get the same result.
    """
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    passthrough_columns = columns_except(docs.columns, added_schema.names)
    input_df = docs.select(
        docs["doc_id"].cast("bigint"),
        "text",
        pack_struct(passthrough_columns).alias("others"),
    )
    phrases = find_repeated_phrases(input_df, window_words)
    docs_with_phrases = input_df.join(phrases.hint("merge"), "doc_id", "left")
    schema = StructType([input_df.schema["others"], *added_schema])
    cleaned = map_batches(
        docs_with_phrases,
        lambda b: [b["others"], *_clean_shard(b, window_words)],
        schema,
    )
    return cleaned.select(
        *unpack_struct("others", passthrough_columns), *added_schema.names
    )


class PhraseAutomaton:
    """Aho-Corasick matcher for equal-length phrases, each tagged with its origin document id."""

    def __init__(self, phrases: pa.Array, origin_ids: list[int], phrase_length: int):
        self._length = phrase_length
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self._origins: dict[bytes, int] = {}
        for hashes, origin_id in zip(
            Words.of(phrases).hashes().reshape(-1, phrase_length), origin_ids
        ):
            self._automaton.add_word(_hashes_to_symbols(hashes))
            phrase_key = hashes.tobytes()
            self._origins[phrase_key] = min(
                origin_id, self._origins.get(phrase_key, origin_id)
            )
        self._automaton.make_automaton()

    def covered_spans(
        self, hashes: np.ndarray, doc_id: int | None
    ) -> list[tuple[int, int]]:
        """Return the merged word ranges of a document that match phrases from earlier documents."""
        spans = []
        if doc_id is None or not self._origins:
            return spans
        for last, _ in self._automaton.iter(_hashes_to_symbols(hashes)):
            start, end = last + 1 - self._length, last + 1
            if self._origins.get(hashes[start:end].tobytes(), doc_id) < doc_id:
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end))
        return spans


def _hashes_to_symbols(hashes: np.ndarray) -> str:
    return (hashes.astype(np.uint8) % _ALPHABET_SIZE + ord("A")).tobytes().decode()


def _clean_shard(shard: pa.RecordBatch, window_words: int) -> Columns:
    origin_ids, phrases = shard["phrases"].flatten().flatten()
    automaton = PhraseAutomaton(phrases, origin_ids.to_pylist(), window_words)
    words = Words.of(shard["text"])
    documents = zip(
        np.split(words.hashes(), words.bounds[1:-1]), shard["doc_id"].to_pylist()
    )
    spans = [automaton.covered_spans(hashes, doc_id) for hashes, doc_id in documents]

    removed_counts = np.array(
        [sum(end - start for start, end in doc_spans) for doc_spans in spans], np.int64
    )
    cleaned_texts = [
        _remove_spans(words, row, doc_spans)
        for row, doc_spans in enumerate(spans)
        if doc_spans
    ]
    texts = pc.replace_with_mask(
        shard["text"], removed_counts > 0, pa.array(cleaned_texts, shard["text"].type)
    )
    return texts, words.counts, removed_counts, spans


def _remove_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> str:
    """Return a row's text with each span replaced by the whitespace that precedes it."""
    boundaries = words.bounds[row] + np.array([0, *np.ravel(spans), words.counts[row]])
    retained_ranges = [
        (start, end) for start, end in boundaries.reshape(-1, 2).tolist() if start < end
    ]
    if not retained_ranges:
        return ""
    parts = [
        words.data[words.starts[start] : words.starts[end]]
        for start, end in retained_ranges[:-1]
    ]
    return b"".join([*parts, words.text_between(*retained_ranges[-1])]).decode(
        errors="replace"
    )
