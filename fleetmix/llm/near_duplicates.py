"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a MinHash signature per document and deduplicate identical shingle sets.
2. Cluster candidates with an LSH forest. This step shuffles only the signatures.
3. Within each cluster, verify pairs on the full shingle sets and compute connected components.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.llm.arrays import change_mask, bounds_to_row_indices, to_binary_array
from fleetmix.llm.batches import Columns, map_batches, pack_struct, unpack_struct
from fleetmix.llm.linking import find_components_within_groups
from fleetmix.llm.lsh_forest import LSHForest, find_candidate_components
from fleetmix.llm.words import shingle_sets
from fleetmix.operators.joins import null_safe_join, lookup_join
from fleetmix.operators.lineage import (
    retain_materialized,
    materialize,
    materialize_with_metrics,
)
from fleetmix.sources.paths import scratch_scope

_SIGNATURE_SCHEMA = "id bigint, n_shingles bigint, digest binary, signature binary"
_SHINGLES_PER_CHUNK = 4096


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    A document's shingles are its distinct n-grams of `shingle_words` words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    `percent` percent. There are no false positives; see `LSHForest` for the small false negative rate.
    `component_id` is the smallest id in the connected component, and `kept` flags that document.

    Null or blank texts have no shingles and are never linked. Rows without an id are never linked
    either, and are always kept. Duplicate rows get the same result.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words at least 1")
    forest = LSHForest(percent / 100, min_depth=max(round(percent / 10) - 3, 1))
    texts_df = docs.select(*aliased_exprs(id="bigint(doc_id)", text="text"))

    def meets_jaccard_threshold(left: pa.Array, right: pa.Array) -> np.ndarray:
        left_sets = shingle_sets(left, shingle_words)
        right_sets = (
            left_sets if left.equals(right) else shingle_sets(right, shingle_words)
        )
        overlap = intersection_sizes(*left_sets, *right_sets)
        return 100 * overlap >= percent * (
            np.diff(left_sets[1])[:, None] + np.diff(right_sets[1]) - overlap
        )

    with scratch_scope():
        signatures_df = materialize(
            map_batches(
                texts_df,
                lambda b: _compute_signatures(b, shingle_words, forest),
                _SIGNATURE_SCHEMA,
            )
        )
        is_comparable = "n_shingles > 0 AND id IS NOT NULL"
        distinct_sets_df = materialize(
            _deduplicate_shingle_sets(signatures_df.filter(is_comparable))
        )
        members_df = _get_candidate_texts(
            texts_df, find_candidate_components(distinct_sets_df, forest).frame
        )
        components = find_components_within_groups(members_df, meets_jaccard_threshold)

        rooted_df = lookup_join(
            distinct_sets_df, components.select("node AS id", "root"), ["id"]
        )
        roots_df = with_columns(rooted_df, root="coalesce(root, id)").filter(
            "root < last_id"
        )
        joined_df = lookup_join(
            signatures_df.drop("signature"),
            roots_df.select("digest", "root"),
            ["digest"],
        )
        grouped_df = with_columns(
            joined_df, component_id=f"IF({is_comparable}, coalesce(root, id), id)"
        )
        output_exprs = (
            "id AS doc_id",
            "n_shingles",
            "component_id",
            "id <=> component_id AS kept",
        )
        return retain_materialized(materialize(grouped_df.selectExpr(*output_exprs)))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the full rows flagged `kept` by `group_near_duplicates`. Duplicate rows appear once."""
    grouped_by_id = group_near_duplicates(docs, shingle_words, percent).groupBy(
        "doc_id"
    )
    id_stats_df = grouped_by_id.agg(
        *aliased_exprs(kept="bool_or(kept)", copies="count(*)")
    )
    duplicate_ids = materialize_with_metrics(
        id_stats_df.filter("NOT kept OR copies > 1"), repeated="count_if(kept)"
    )
    packed_df = docs.select("doc_id", pack_struct(docs.columns).alias("row"))
    deduplicated_df = null_safe_join(
        packed_df,
        duplicate_ids.frame.select("doc_id").hint("merge"),
        ["doc_id"],
        "anti",
    )
    if duplicate_ids.metrics["repeated"]:
        repeated_df = lookup_join(
            packed_df,
            duplicate_ids.frame.filter("kept").select("doc_id"),
            ["doc_id"],
            "semi",
        )
        deduplicated_df = deduplicated_df.union(repeated_df.distinct())
    return deduplicated_df.select(*unpack_struct("row", docs.columns))


def intersection_sizes(
    values: np.ndarray,
    bounds: np.ndarray,
    other_values: np.ndarray,
    other_bounds: np.ndarray,
) -> np.ndarray:
    """Compute pairwise intersection sizes of two set collections using indicator matrix products."""
    num_sets = len(bounds) - 1
    num_other_sets = len(other_bounds) - 1
    is_self_join = values is other_values
    rows = bounds_to_row_indices(bounds)
    if not is_self_join:
        rows = np.concatenate([rows, num_sets + bounds_to_row_indices(other_bounds)])
        values = np.concatenate([values, other_values])
    order = np.argsort(values)
    is_first = change_mask(values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = rows[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    sizes = np.zeros((num_sets, num_other_sets), np.int64)
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _SHINGLES_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_CHUNK]))
        shape = num_sets if is_self_join else num_sets + num_other_sets, min(
            num_columns - start, _SHINGLES_PER_CHUNK
        )
        indicators = np.zeros(shape, np.float32)
        indicators[rows[chunk], columns[chunk] - start] = 1
        sizes += (
            indicators[:num_sets] @ indicators[len(indicators) - num_other_sets :].T
        ).astype(np.int64)
    if is_self_join:
        np.fill_diagonal(sizes, np.diff(bounds))
    return sizes


def _compute_signatures(
    batch: pa.RecordBatch, shingle_words: int, forest: LSHForest
) -> Columns:
    hashes, bounds = shingle_sets(batch["text"], shingle_words)
    digests = list(map(xxhash.xxh3_128_digest, np.split(hashes, bounds[1:-1])))
    signatures = forest.signatures(hashes, bounds).ravel()
    binary_signatures = to_binary_array(
        signatures, np.arange(len(bounds)) * forest.width
    )
    return batch["id"], np.diff(bounds), digests, binary_signatures


def _deduplicate_shingle_sets(signatures_df: DataFrame) -> DataFrame:
    """Return one row per shingle set, with its smallest id as `id` and its largest as `last_id`."""
    any_value_exprs = {
        column: f"any_value({column})" for column in ("n_shingles", "signature")
    }
    return signatures_df.groupBy("digest").agg(
        *aliased_exprs(id="min(id)", last_id="max(id)", **any_value_exprs)
    )


def _get_candidate_texts(texts_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return only the texts in a candidate component, so that no others are processed again."""
    endpoints_df = with_columns(components_df, id="explode(array(node, root))")
    members_df = endpoints_df.groupBy("id").agg(*aliased_exprs(group="min(root)"))
    candidates_df = (
        texts_df.toDF("id", "payload")
        .join(members_df.hint("merge"), "id")
        .dropDuplicates(["id"])
    )
    return materialize(
        with_columns(candidates_df, weight="bigint(octet_length(payload))")
    )
