"""Vectorized word splitting and hashing for text batches, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetmix.llm.arrays import (
    lengths_to_bounds,
    from_binary_array,
    concat_ranges,
    unique_per_row,
    rolling_hashes,
    splitmix64_mix,
)

_LOAD_BYTES = 8


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace (space, tab, LF, VT, FF and CR).

    `data` holds the UTF-8 texts, each followed by a space and delimited by `text_bounds`. `starts`
    and `ends` are the words' byte offsets in `data`, and `bounds` gives each text's range of words.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Null texts have no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, text_bounds = from_binary_array(padded)
        edges = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def text_between(self, start: int, end: int) -> bytes:
        """Return the original text from word `start` (inclusive) to word `end` (exclusive)."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def load_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(_LOAD_BYTES, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span.

    The first and last eight bytes cover most words. Longer spans fall back to xxHash.
    """
    lengths = ends - starts
    windows = load_uint64_windows(data)
    excess_bits = (np.maximum(_LOAD_BYTES - lengths, 0) * 8).astype(np.uint64)
    heads = windows[starts] << excess_bits
    tails = windows[np.maximum(ends - _LOAD_BYTES, starts)] << excess_bits
    long_indices = np.flatnonzero(lengths > 2 * _LOAD_BYTES)
    view = data.data
    spans = (
        view[start:end]
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    )
    tails[long_indices] = np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64)
    return splitmix64_mix((splitmix64_mix(heads) ^ lengths.astype(np.uint64)) + tails)


def shingle_hashes(
    hashes: np.ndarray, bounds: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `shingle_size` consecutive items, and per-row bounds.

    A shorter row produces a single shingle, and an empty row produces none.
    """
    row_lengths = np.diff(bounds)
    padded_bounds = lengths_to_bounds(np.maximum(row_lengths, shingle_size))
    padded = np.insert(
        hashes, np.repeat(bounds[1:], np.maximum(shingle_size - row_lengths, 0)), 0
    )
    counts = np.where(row_lengths > 0, np.maximum(row_lengths - shingle_size + 1, 1), 0)
    return rolling_hashes(padded, shingle_size)[
        concat_ranges(padded_bounds[:-1], counts)
    ], lengths_to_bounds(counts)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes and bounds, ignoring ASCII case."""
    words = Words.of(pc.ascii_lower(texts))
    return unique_per_row(*shingle_hashes(words.hashes(), words.bounds, shingle_words))
