"""Approximate nearest neighbours by Euclidean distance, using a random projection forest.

Each tree splits the space along its own random axes into leaves of bounded size. A point is only
compared with others in the same leaf, so the work per point does not grow with the dataset. Spark
performs the upper splits until each cell fits in one task, and that task performs the rest locally.

Reported distances are exact. With the defaults, recall is above 95% for 20,000 points distributed
uniformly over nine dimensions, and higher for clustered data.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmix.functions.counts import strict_row_sum
from fleetmix.functions.sql import with_columns, aliased_exprs, listed
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import (
    Measured,
    discard,
    materialize,
    materialize_with_metrics,
)
from fleetmix.operators.ordered import top_k_per_group
from fleetmix.operators.partitioning import repartition_by_keys

NUM_TREES = 12
LEAF_SIZE = 400
CELL_SIZE = 2**15

_SPLITS_PER_LEVEL = 4


def nearest_neighbours(
    df: DataFrame,
    id_col: str,
    coordinates: Sequence[str],
    k: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return `k` approximate neighbours per `id`, as `peer`, 1-based `position` and `distance`."""
    points = materialize_with_metrics(
        df.select(*aliased_exprs(id=id_col, point=f"array({listed(coordinates)})"))
    )
    # Rows with identical coordinates share their neighbours, so only k + 1 of them need indexing.
    candidates_df = top_k_per_group(points.frame, ["point"], ["id"], k + 1).select(
        "id", "point"
    )
    root_cells_df = with_columns(
        candidates_df, tree=f"explode(sequence(0, {NUM_TREES - 1}))", cell="''"
    )
    assigned_df = _split_oversized_cells(
        root_cells_df, points.rows, len(coordinates), cell_size
    )

    top_peers_expr = (
        f"slice(sort_array(array_distinct(flatten(collect_list(peers)))), 1, {k + 1})"
    )
    neighbours_df = (
        _search_leaves(assigned_df, k + 1)
        .groupBy("point")
        .agg(*aliased_exprs(peers=top_peers_expr))
    )
    joined_df = lookup_join(
        points.frame, _backfill_neighbours(neighbours_df, points, k + 1), ["point"]
    )
    explode_expr = f"posexplode(slice(filter(peers, other -> other.id != id), 1, {k})) AS (index, other)"
    return joined_df.selectExpr("id", explode_expr).select(
        "id",
        *aliased_exprs(
            peer="other.id", position="index + 1", distance="other.distance"
        ),
    )


def generate_tree_axes(tree_id: int, num_dims: int) -> np.ndarray:
    """Return a random orthonormal basis seeded by `tree_id`, with one axis per row."""
    return np.linalg.qr(
        np.random.default_rng(tree_id).normal(size=(num_dims, num_dims))
    )[0]


def split_into_leaves(
    points: np.ndarray, tree_id: int, leaf_size: int = LEAF_SIZE
) -> Iterator[np.ndarray]:
    """Yield point indices for the fewest balanced leaves, splitting on the highest-variance axis."""
    projected = points @ generate_tree_axes(tree_id, points.shape[1]).T
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        num_leaves = -(-len(indices) // leaf_size)
        if num_leaves == 1:
            yield indices
        else:
            node_points = projected[indices]
            sorted_indices = indices[
                np.argsort(
                    node_points[:, node_points.var(axis=0).argmax()], kind="stable"
                )
            ]
            stack += np.split(
                sorted_indices, [len(indices) * (num_leaves // 2) // num_leaves]
            )


def _split_oversized_cells(
    df: DataFrame, largest_size: int, num_dims: int, cell_size: int
) -> DataFrame:
    """Split cells at their mean along several axes, level by level, until all fit `cell_size`.

    A cell's ID is its parent's ID with one letter appended.
    """
    tree_axes = [generate_tree_axes(tree_id, num_dims) for tree_id in range(NUM_TREES)]
    splits = range(_SPLITS_PER_LEVEL)
    axis_stats = listed(
        f"named_struct('low', min(along[{i}]), 'mean', avg(along[{i}]), 'high', max(along[{i}]))"
        for i in splits
    )
    # Fall back to a hash split when points are too close for the mean to separate them.
    split_bits = (
        f"""IF(size > {cell_size * 2**i}L, {2**i}, 0) * int(IF(
            spans[{i}].mean >= spans[{i}].low AND spans[{i}].mean < spans[{i}].high,
            along[{i}] > spans[{i}].mean, xxhash64(id, cell, {i}) < 0))"""
        for i in splits
    )
    child_cell_expr = f"concat(cell, char(ascii('a') + {strict_row_sum(split_bits)}))"

    level, stale_dfs = 0, []
    while largest_size > cell_size:
        axis_indices = [(level * _SPLITS_PER_LEVEL + i) % num_dims for i in splits]
        cases = (
            f"WHEN {tree_id} THEN {_projections(axes[axis_indices])}"
            for tree_id, axes in enumerate(tree_axes)
        )
        projected_df = materialize(
            with_columns(df, along=f"CASE tree {' '.join(cases)} END")
        )
        discard(*stale_dfs)
        stats_df = projected_df.groupBy("tree", "cell").agg(
            *aliased_exprs(size="count(*)", spans=f"array({axis_stats})")
        )
        cell_stats = materialize_with_metrics(stats_df, largest="max(size)")
        split_df = with_columns(
            lookup_join(projected_df, cell_stats, ["tree", "cell"]),
            cell=child_cell_expr,
        )
        df = split_df.select(*df.columns)
        largest_size = cell_stats.metrics["largest"]
        level, stale_dfs = level + 1, [projected_df, cell_stats.frame]
    return df


def _projections(axes: np.ndarray) -> str:
    dot_products = (
        strict_row_sum(f"point[{i}] * {weight}D" for i, weight in enumerate(axis))
        for axis in axes
    )
    return f"array({listed(dot_products)})"


def _search_leaves(df: DataFrame, num_neighbours: int) -> DataFrame:
    """Return the nearest `peers` in the same leaf per point and tree, including the point itself."""

    def search_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.concat_batches(list(batches)).sort_by("lot")
        points = cell["point"].flatten().to_numpy().reshape(len(cell), -1)
        for leaf in split_into_leaves(
            points, cell["tree"][0].as_py(), max(LEAF_SIZE, 2 * num_neighbours)
        ):
            indices, distances = _find_local_neighbours(points[leaf], num_neighbours)
            fields = pa.array(distances.ravel()), cell["id"].take(leaf[indices].ravel())
            pairs = pa.StructArray.from_arrays(fields, ["distance", "id"])
            offsets = np.arange(len(leaf) + 1, dtype=np.int32) * indices.shape[1]
            peers = pa.ListArray.from_arrays(offsets, pairs)
            yield pa.record_batch({"point": cell["point"].take(leaf), "peers": peers})

    peer_type = (
        f"struct<distance: double, id: {df.schema['id'].dataType.simpleString()}>"
    )
    grouped = repartition_by_keys(
        with_columns(df, lot="xxhash64(id)"), "tree", "cell"
    ).groupBy("tree", "cell")
    return grouped.applyInArrow(
        search_cell, f"point array<double>, peers array<{peer_type}>"
    )


def _find_local_neighbours(
    points: np.ndarray, num_neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's nearest neighbours, by brute force."""
    num_neighbours = min(num_neighbours, len(points))
    centred = points - points.mean(axis=0)
    distance_scores = (centred**2).sum(axis=1) / 2 - centred @ centred.T
    indices = np.argpartition(distance_scores, num_neighbours - 1, axis=1)[
        :, :num_neighbours
    ]
    return indices, np.linalg.norm(points[indices] - points[:, None], axis=2)


def _backfill_neighbours(
    neighbours_df: DataFrame, points: Measured, num_neighbours: int
) -> Measured | DataFrame:
    """Add arbitrary fallback neighbours to outliers for which the trees found too few."""
    min_peers = min(num_neighbours, points.rows)
    measured = materialize_with_metrics(
        neighbours_df, lonely=f"count_if(size(peers) < {min_peers})"
    )
    if not measured.metrics["lonely"]:
        return measured
    fallback_df = (
        points.frame.orderBy("id")
        .limit(num_neighbours)
        .agg(*aliased_exprs(spare="collect_list(struct(*))"))
    )
    flagged_df = with_columns(measured.frame, lonely=f"size(peers) < {min_peers}")
    squared_distance = "aggregate(zip_with(point, s.point, (a, b) -> pow(a - b, 2)), 0D, (a, b) -> a + b)"
    fallback_peers = f"""transform(filter(spare, s -> NOT array_contains(peers.id, s.id)),
        s -> named_struct('distance', sqrt({squared_distance}), 'id', s.id))"""
    joined_df = lookup_join(
        flagged_df, with_columns(fallback_df, lonely="size(spare) > 0"), ["lonely"]
    )
    peers_expr = f"IF(lonely, sort_array(concat(peers, {fallback_peers})), peers)"
    return joined_df.select("point", *aliased_exprs(peers=peers_expr))
