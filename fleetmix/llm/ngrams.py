"""Hashed character n-grams for a batch of texts. N-gram length is measured in UTF-8 bytes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetmix.llm.arrays import (
    from_binary_array,
    odd_multipliers,
    bounds_to_row_indices,
)
from fleetmix.llm.words import load_uint64_windows

GAP = ord(" ")
SECTION_BYTES = 2**19


@dataclass(frozen=True)
class TextSection:
    """A chunk of normalised text that starts and ends with a separator.

    `rows` maps each byte to its row in the batch. `bounds` holds the offsets of all texts in the
    batch, relative to the start of the section.
    """

    data: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    loads: np.ndarray

    def buckets(self, n: int, bits: int) -> np.ndarray:
        """Hash the n-gram at each position into one of 2^`bits` buckets (n <= 8)."""
        hashes = self.loads & np.uint64(2 ** (8 * n) - 1)
        hashes *= odd_multipliers(n)[-1]
        hashes >>= np.uint64(64 - bits)
        return hashes.view(np.int64)

    def overruns(self, n: int) -> np.ndarray:
        """Return the positions whose n-gram extends past the end of its text."""
        positions = self.bounds[1:, None] - np.arange(1, n)
        text_starts = self.bounds[:-1, None].clip(0)
        return positions[(positions >= text_starts) & (positions < len(self.data))]


def iter_normalised_sections(texts: pa.Array) -> Iterator[TextSection]:
    """Normalise texts and yield them in sections of about `SECTION_BYTES`.

    Texts are lowercased, and each run of ASCII whitespace and punctuation is collapsed to one
    `GAP`. Every text starts and ends with a separator, and nulls are treated as empty.
    The section size bounds the memory used by the n-grams of a very long text.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    raw, bounds = from_binary_array(
        pc.binary_join_element_wise("", lowercased, "", " ")
    )
    translation_table = bytes(
        b if b >= 0x80 or chr(b).isalnum() else GAP for b in range(256)
    )
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    is_repeat = (data == GAP) & (np.roll(data, 1) == GAP)
    is_repeat[bounds[:-1]] = False
    data = data[~is_repeat]
    bounds = bounds - np.searchsorted(np.flatnonzero(is_repeat), bounds)

    start = 0
    data_bytes = data.tobytes()
    uint64_windows = load_uint64_windows(data)
    while start < len(data):
        last = data_bytes.index(GAP, min(start + SECTION_BYTES, len(data) - 1))
        section_slice = slice(start, last + 1)
        section_bounds = bounds - start
        rows = bounds_to_row_indices(section_bounds.clip(0, last + 1 - start))
        yield TextSection(
            data[section_slice],
            section_bounds,
            rows,
            uint64_windows[section_slice].copy(),
        )
        start = last if last < len(data) - 1 else len(data)
