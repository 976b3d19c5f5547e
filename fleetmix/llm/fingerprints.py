"""Threshold-scaled text sketches (FracMinHash: Irber et al., 2022).

A sketch holds every shingle hash in the lowest 1/`scale` of the hash range. Its size grows with the
text, and all sketches sample the same shingles. Sketches can therefore be merged by union, and the
containment of a short text in a very long one can be estimated, which a fixed-size sketch does not
support.

A *fingerprint* is a struct of the `sketch` and the text's `digest`. The digest detects exact
matches between texts that are too short to have a sketch. The functions that compare fingerprints
take and return SQL expression strings.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetmix.functions.sql import aliased_exprs
from fleetmix.llm.arrays import (
    lengths_to_bounds,
    from_binary_array,
    odd_multipliers,
    unique_per_row,
    splitmix64_mix,
    to_list_array,
)
from fleetmix.llm.batches import map_batches, columns_except, pack_struct, unpack_struct
from fleetmix.llm.words import load_uint64_windows, is_space

FINGERPRINT_TYPE = "struct<digest bigint, sketch array<bigint>>"
SHINGLE_BYTES = 16

_BATCH_BYTES = 2**17


def add_fingerprints(
    docs: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    scale: int = 32,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Select the `keep` columns and append full-text fingerprints, without a shuffle.

    `text_cols` maps each output column to its input text column, by default `fingerprint` to
    `text`. Shingles are windows of `SHINGLE_BYTES` bytes, taken after lower-casing A-Z and
    collapsing whitespace to single spaces. Null text is treated as empty. Short texts can have an
    empty sketch. Only fingerprints with the same `scale` can be compared or merged.
    """
    text_cols = text_cols or {"fingerprint": "text"}
    passthrough_cols = columns_except(docs.columns if keep is None else keep, text_cols)
    input_cols = [
        docs[column].alias(f"text_{i}") for i, column in enumerate(text_cols.values())
    ]
    input_df = docs.select(pack_struct(passthrough_cols).alias("_kept"), *input_cols)
    added_schema = StructType.fromDDL(
        ", ".join(f"{name} {FINGERPRINT_TYPE}" for name in text_cols)
    )
    fingerprints_df = map_batches(
        input_df,
        lambda batch: [
            batch[0],
            *(compute_fingerprints(column, scale) for column in batch.columns[1:]),
        ],
        StructType([input_df.schema[0], *added_schema]),
        "text_0",
        _BATCH_BYTES,
    )
    return fingerprints_df.select(*unpack_struct("_kept", passthrough_cols), *text_cols)


def compute_fingerprints(texts: pa.Array, scale: int) -> pa.StructArray:
    """Compute the fingerprint of each text in a batch."""
    data, bounds = _normalise_texts(texts)
    windows = load_uint64_windows(data)
    tail_offset = SHINGLE_BYTES - windows.itemsize
    hashes = splitmix64_mix(
        splitmix64_mix(windows[:-tail_offset])
        + windows[tail_offset:] * odd_multipliers(1)
    )
    positions = np.flatnonzero(hashes <= np.uint64((2**64 - 1) // scale))
    row_indices = np.searchsorted(bounds, positions, "right") - 1
    in_bounds = positions + SHINGLE_BYTES <= bounds[row_indices + 1]
    hash_counts = np.bincount(row_indices[in_bounds], minlength=len(texts))
    sketches = to_list_array(
        *unique_per_row(
            hashes[positions[in_bounds]].view(np.int64), lengths_to_bounds(hash_counts)
        )
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.split(data, bounds[1:-1])), np.uint64
    )
    return pa.StructArray.from_arrays(
        [digests.view(np.int64), sketches], ["digest", "sketch"]
    )


def estimate_jaccard(left: str, right: str) -> str:
    """Estimate Jaccard similarity: 1 for equal texts, otherwise 0 if both sketches are empty."""
    intersection_size = _sketch_intersection_size(left, right)
    return _estimate_overlap(
        left, right, f"size({left}.sketch) + size({right}.sketch) - {intersection_size}"
    )


def estimate_containment(part: str, whole: str) -> str:
    """Estimate containment of `part` in `whole`: 1 for equal texts, else 0 for an empty sketch."""
    return _estimate_overlap(part, whole, f"size({part}.sketch)")


def merge_fingerprints(left: str, right: str) -> str:
    """Merge two fingerprints by taking the union of their sketches. The digest is null."""
    sketch = f"sort_array(array_union({left}.sketch, {right}.sketch))"
    return f"named_struct('digest', bigint(NULL), 'sketch', {sketch})"


def format_fingerprint(fingerprint: str) -> str:
    """Format a fingerprint in hexadecimal as `digest:hash,hash,...`."""
    sketch = f"array_join(transform({fingerprint}.sketch, h -> hex(h)), ',')"
    return f"concat(hex({fingerprint}.digest), ':', {sketch})"


def merge_sketches_by_key(
    df: DataFrame, key: str, fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """Merge sketches by `key`, returning one row per `hash` because group size is unbounded."""
    return df.select(
        key, *aliased_exprs(hash=f"explode({fingerprint_col}.sketch)")
    ).distinct()


def _sketch_intersection_size(left: str, right: str) -> str:
    return f"size(array_intersect({left}.sketch, {right}.sketch))"


def _estimate_overlap(left: str, right: str, denominator: str) -> str:
    ratio = f"coalesce(try_divide({_sketch_intersection_size(left, right)}, {denominator}), 0D)"
    return f"IF({left}.digest = {right}.digest, 1D, {ratio})"


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case the texts and follow each word with one space. Returns the bytes and bounds."""
    lowered = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    data, bounds = from_binary_array(pc.binary_join_element_wise(lowered, "", " "))
    space_mask = is_space(data)
    extra_space_mask = space_mask & np.roll(space_mask, 1)
    collapsed = np.maximum(data, space_mask * np.uint8(ord(" ")))[~extra_space_mask]
    return collapsed, bounds - np.searchsorted(np.flatnonzero(extra_space_mask), bounds)
