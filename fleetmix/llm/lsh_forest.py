"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree sorts the MinHash signatures after rotating them by a different offset. A *region* is the
LSH bucket of signatures that share their first `min_depth` values in a tree. Within a region the
depth is adaptive: a *leaf* is the shortest prefix shared by at most `leaf_size` signatures. Candidate
pairs are members of the same leaf, plus sort-order neighbours, which have the longest common prefixes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, aliased_exprs, listed
from fleetmix.llm.arrays import (
    change_mask,
    from_binary_array,
    odd_multipliers,
    rolling_min,
    splitmix64_mix,
)
from fleetmix.llm.batches import arrow_schema, to_record_batch
from fleetmix.llm.linking import (
    LINK_SCHEMA,
    extend_components,
    links_to_components,
    spanning_links,
)
from fleetmix.operators.joins import shuffle_lookup_join
from fleetmix.operators.lineage import Measured, materialize_with_metrics

# A candidate pair's estimated similarity may be this many standard deviations below the threshold.
_TOLERANCE = 5
_LEAVES_PER_PARTITION = 64


@dataclass(frozen=True)
class LSHForest:
    """LSH forest configuration for finding sets with a Jaccard similarity of at least `threshold`.

    Two sets with similarity s share no region with probability (1 - s ** min_depth) ** trees. The
    tree count keeps this below `miss_rate` at the threshold; it drops sharply at higher similarities.
    """

    threshold: float
    min_depth: int = 5
    leaf_size: int = 16
    miss_rate: float = 4e-6

    @property
    def trees(self) -> int:
        """The number of trees needed to meet `miss_rate`."""
        tree_miss_rate = max(1 - self.threshold**self.min_depth, self.miss_rate)
        return math.ceil(math.log(self.miss_rate, tree_miss_rate))

    @property
    def width(self) -> int:
        """The number of values in a signature."""
        return self.trees * self.min_depth

    def signatures(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute a signature of one-byte MinHash values for each set of hashes."""
        values = hashes.astype(np.uint32) | np.uint32(1)
        is_nonempty = np.diff(bounds) > 0
        starts = bounds[:-1][is_nonempty]
        min_hashes = np.zeros((len(is_nonempty), self.width), np.uint64)
        multipliers = odd_multipliers(self.width).astype(np.uint32)
        min_hashes[is_nonempty] = np.stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers], 1
        )
        return splitmix64_mix(min_hashes).astype(np.uint8)

    def candidates(
        self, paths: np.ndarray, regions: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs as (2, n) index arrays. `paths` must be sorted within each region."""
        mismatches = paths[1:] != paths[:-1]
        prefix_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), self.width
        )
        prefix_lengths[regions[1:] != regions[:-1]] = 0
        yield np.flatnonzero(prefix_lengths) + [[0], [1]]

        # For each adjacent pair, find the longest prefix shared by more than `leaf_size` signatures.
        window_prefix_lengths = rolling_min(
            np.pad(prefix_lengths, self.leaf_size - 1), self.leaf_size
        )
        split_depths = -rolling_min(-window_prefix_lengths, self.leaf_size)
        leaf_ids = np.cumsum(np.append(True, prefix_lengths <= split_depths))
        for distance in range(2, self.leaf_size):
            yield np.flatnonzero(leaf_ids[distance:] == leaf_ids[:-distance]) + [
                [0],
                [distance],
            ]

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether signatures match closely enough that their sets could meet the threshold."""
        stddev = math.sqrt(self.width * self.threshold * (1 - self.threshold))
        num_matches = (left == right).sum(axis=-1, dtype=np.uint32)
        return num_matches >= self.width * self.threshold - _TOLERANCE * stddev

    def plausible_pairs(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Evaluate `plausible` for every pair of serialized signatures from `left` and `right`."""
        right_matrix = self.matrix(right)
        rows = [
            self.plausible(signature, right_matrix) for signature in self.matrix(left)
        ]
        return np.array(rows, bool).reshape(len(left), len(right))

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row per signature."""
        return from_binary_array(signatures)[0].reshape(-1, self.width)


def find_candidate_components(signatures_df: DataFrame, forest: LSHForest) -> Measured:
    """Find the connected components of plausible candidate pairs among (`id`, `signature`) rows.

    If a region larger than `leaf_size` still spans several components, its remaining pairs are also
    checked. The adaptive depth therefore saves work without missing any pair that shares a region.
    """
    signatures_df = signatures_df.select("id", "signature")
    shared_regions_df = _find_shared_regions(signatures_df, forest).join(
        signatures_df.hint("merge"), "id"
    )
    entries = materialize_with_metrics(shared_regions_df, largest="max(size)")
    components = links_to_components(
        materialize_with_metrics(_link_sorted_neighbours(entries.frame, forest))
    )
    if (entries.metrics["largest"] or 0) <= forest.leaf_size:
        return components
    large_regions_df = entries.frame.filter(f"size > {forest.leaf_size}")
    members_df = with_columns(
        large_regions_df, group="region", payload="signature", weight=f"{forest.width}L"
    )
    return extend_components(components, members_df, forest.plausible_pairs)


def _find_shared_regions(signatures_df: DataFrame, forest: LSHForest) -> DataFrame:
    """Return `id`, `tree`, `region` and region `size` for regions with more than one signature."""
    prefix_hash_exprs = (
        f"xxhash64({tree}, substring(signature, {tree * forest.min_depth + 1}, {forest.min_depth}))"
        for tree in range(forest.trees)
    )
    entries_df = signatures_df.selectExpr(
        "id", f"posexplode(array({listed(prefix_hash_exprs)})) AS (tree, region)"
    )
    region_sizes_df = entries_df.groupBy("region").agg(*aliased_exprs(size="count(*)"))
    return shuffle_lookup_join(
        entries_df, region_sizes_df.filter("size > 1"), ["region"], "inner"
    )


def _link_sorted_neighbours(entries_df: DataFrame, forest: LSHForest) -> DataFrame:
    """Sort each region and link its candidate pairs. Large regions are first split by salting."""
    schema = arrow_schema(LINK_SCHEMA)

    def link_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_partitions(batches):
            paths = forest.matrix(batch["path"])
            candidates = forest.candidates(paths, batch["part"].to_numpy())
            pairs = np.hstack(
                [
                    indices[:, forest.plausible(*paths[indices])]
                    for indices in candidates
                ]
            )
            yield to_record_batch(
                spanning_links(batch["id"].to_numpy(), *pairs), schema
            )

    path_expr = f"substring(concat(signature, signature), tree * {forest.min_depth} + 1, {forest.width})"
    salt_expr = f"pmod(xxhash64(id, tree), ceil(size / {_LEAVES_PER_PARTITION * forest.leaf_size}))"
    salted_df = entries_df.select(
        "id", *aliased_exprs(part=f"xxhash64(region, {salt_expr})", path=path_expr)
    )
    sorted_df = salted_df.repartition("part").sortWithinPartitions("part", "path", "id")
    return sorted_df.mapInArrow(link_candidates, LINK_SCHEMA)


def _align_batches_to_partitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that batch boundaries fall only where `part` changes."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_part_start = int(
            np.flatnonzero(change_mask(combined["part"].to_numpy()))[-1]
        )
        pending = [combined.slice(last_part_start)]
        if last_part_start:
            yield combined.slice(0, last_part_start)
    yield from pending
