"""Deterministic k-means whose result is independent of input order and partitioning.

Many initializations are tried on a small, hash-based weighted sample that favours points far from
the mean (a lightweight coreset: Bachem, Lucic and Krause, KDD 2018). The best few are then refined
together on the full dataset, with one pass per iteration.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fleetmix.functions.counts import strict_row_sum
from fleetmix.functions.sql import with_columns, aliased_exprs, listed
from fleetmix.operators.lineage import Measured, materialize_with_metrics
from fleetmix.sources.paths import scratch_scope

SAMPLE_SIZE = 2000

_STARTS, _REFINED_STARTS = 32, 3
_SAMPLE_STEPS, _MOST_PASSES = 20, 100
_CONVERGENCE_THRESHOLD = 0.005

# The low bits of floating-point sums depend on row order. Rounding keeps the result deterministic.
_DECIMALS = 13


def fit_kmeans(df: DataFrame, feature_cols: Sequence[str], k: int) -> np.ndarray:
    """Return `k` cluster centres in sorted order, or fewer if there are fewer distinct points.

    Refinement stops once updating the centres to their cluster means would reassign almost no rows.
    """
    axes = range(len(feature_cols))

    def moment_expr(power: int) -> str:
        means = (
            f"try_divide(sum(count * pow(point[{a}], {power})), sum(count))"
            for a in axes
        )
        return f"array({listed(means)})"

    with scratch_scope():
        point_counts = df.groupBy(
            *aliased_exprs(point=f"array({listed(feature_cols)})")
        ).count()
        points = materialize_with_metrics(
            point_counts, mean=moment_expr(1), mean_square=moment_expr(2)
        )
        if points.rows <= k:
            return np.reshape(
                sorted(row.point for row in points.frame.take(k)), (-1, len(axes))
            )
        sample, weights = _sample_coreset(points)
        fits = [
            _fit_local_kmeans(sample, weights, k, np.random.default_rng(seed))
            for seed in range(_STARTS)
        ]
        best_fits = sorted(fits, key=lambda fit: fit[0])[:_REFINED_STARTS]
        return np.unique(
            _refine_centres(
                points.frame, np.array([centres for _, centres in best_fits])
            ),
            axis=0,
        )


def nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> str:
    """Return a SQL expression for the zero-based index of each row's nearest centre."""
    distances = (_squared_distance(feature_cols, centre) for centre in centres)
    candidates = (
        f"named_struct('distance', {d}, 'number', {i})" for i, d in enumerate(distances)
    )
    return f"array_min(array({listed(candidates)})).number" if len(centres) else "0"


def _squared_distance(feature_cols: Sequence[str], centre: np.ndarray) -> str:
    return strict_row_sum(
        f"pow({column} - {value}D, 2)" for column, value in zip(feature_cols, centre)
    )


def _sample_coreset(points: Measured) -> tuple[np.ndarray, np.ndarray]:
    """Return a priority sample of the distinct points, weighted by the rows each represents."""
    mean = np.array(points.metrics["mean"])
    variance = max(
        round(sum(points.metrics["mean_square"] - mean**2), _DECIMALS), 10**-_DECIMALS
    )
    feature_cols = [f"point[{axis}]" for axis in range(len(mean))]
    with_priority = with_columns(
        points.frame,
        size=f"count * (1 + {_squared_distance(feature_cols, mean.round(_DECIMALS))} / {variance}D)",
        priority=f"size * {2**53}D / (shiftrightunsigned(xxhash64(point), 11) + 1)",
    )
    sample = with_priority.orderBy(desc("priority")).limit(SAMPLE_SIZE).toArrow()
    cutoff = sample["priority"][-1].as_py() if points.rows > SAMPLE_SIZE else 0
    weights = sample["count"].to_numpy() * np.maximum(
        cutoff / sample["size"].to_numpy(), 1
    )
    return np.array(sample["point"].to_pylist()), weights


def _fit_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialization and return the cost and centres."""
    centres = np.zeros((0, points.shape[1]))
    sampling_weights = weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _assign_clusters(points, centres)[1]
    for _ in range(_SAMPLE_STEPS):
        centres = _update_centres(
            _cluster_sums(points, weights, _assign_clusters(points, centres)[0], k),
            centres,
        )
    return weights @ _assign_clusters(points, centres)[1], centres


def _refine_centres(points: DataFrame, initial_centres: np.ndarray) -> np.ndarray:
    """Iterate all initializations until the lowest-cost one converges, and return its centres."""
    previous = current = initial_centres
    for iteration in range(_MOST_PASSES):
        num_reassigned, costs, sums = _run_lloyd_iteration(points, previous, current)
        best = np.argmin(costs.astype(np.float32))
        if (
            iteration
            and num_reassigned[best] <= _CONVERGENCE_THRESHOLD * sums[best, :, -1].sum()
        ):
            return previous[best]
        previous = current
        current = _update_centres(sums, current)
    raise ArithmeticError(f"The clusters did not settle in {_MOST_PASSES} passes")


def _run_lloyd_iteration(
    points: DataFrame, previous: np.ndarray, current: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the reassigned row count, cost and `_cluster_sums` for each initialization."""
    num_inits, k, num_features = current.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_inits, 2 + k * (num_features + 1)))
        for batch in batches:
            features = batch["point"].flatten().to_numpy().reshape(-1, num_features)
            weights = batch["count"].to_numpy()
            for total, prev_centres, centres in zip(totals, previous, current):
                labels, distances = _assign_clusters(features, centres)
                total[:2] += (
                    weights @ (labels != _assign_clusters(features, prev_centres)[0]),
                    weights @ distances,
                )
                total[2:] += _cluster_sums(features, weights, labels, k).ravel()
        yield pa.record_batch(
            {"place": np.arange(totals.size), "value": totals.ravel()}
        )

    partial_sums = points.mapInArrow(aggregate_partition, "place bigint, value double")
    sums = (
        partial_sums.groupBy("place")
        .agg(*aliased_exprs(value="sum(value)"))
        .toArrow()
        .sort_by("place")
    )
    totals = sums["value"].to_numpy().reshape(num_inits, -1)
    return totals[:, 0], totals[:, 1], totals[:, 2:].reshape(num_inits, k, -1)


def _assign_clusters(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    diffs = points[:, None] - centres
    distances = np.einsum("pcd,pcd->pc", diffs, diffs)
    return distances.argmin(axis=1), distances.min(axis=1)


def _cluster_sums(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return each cluster's weighted sum of points, with its total weight as the last column."""
    return (np.eye(k)[labels].T * weights) @ np.column_stack(
        [points, np.ones(len(points))]
    )


def _update_centres(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Move each centre to its cluster mean, unless the cluster is empty or the shift negligible."""
    weights = sums[..., -1:]
    means = np.divide(sums[..., :-1], weights, out=centres.copy(), where=weights > 0)
    return np.where(
        abs(means - centres) > 10**-_DECIMALS, means.round(_DECIMALS), centres
    )
