"""Grouped least squares, solved from aggregated cross-products instead of raw rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fleetmix.functions.sql import aliased_exprs

_TOLERANCE = 1e-12


def fit_per_group(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    targets: Sequence[str],
    solver: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Fit one model per value of the string column `key`.

    Returns each group's row count as `observations` and `solver(X'X, X'Y)` as `solution`. Each task
    shuffles one small matrix per group, so the cost of a fit does not depend on skew.
    """
    num_columns = len(features) + len(targets)

    def compute_cross_products(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group_key, group in batch.groupby(key):
                values = group.drop(columns=key).to_numpy(dtype=float)
                cross_products = values[:, : len(features)].T @ values
                yield pd.DataFrame(
                    {
                        key: [group_key],
                        "size": [len(group)],
                        "sums": [cross_products.ravel()],
                    }
                )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        cross_products = (
            pdf.sort_values("pos")["total"]
            .to_numpy()
            .reshape(len(features), num_columns)
        )
        solution = solver(
            cross_products[:, : len(features)], cross_products[:, len(features) :]
        )
        return pdf.head(1)[[key, "observations"]].assign(solution=[solution.ravel()])

    variable_exprs = {
        f"v{index}": expr for index, expr in enumerate([*features, *targets])
    }
    return (
        df.select(key, *aliased_exprs(**variable_exprs))
        .mapInPandas(
            compute_cross_products, f"{key} string, size bigint, sums array<double>"
        )
        .selectExpr(key, "size", "posexplode(sums)")
        .groupBy(key, "pos")
        .agg(*aliased_exprs(observations="sum(size)", total="sum(col)"))
        .groupBy(key)
        .applyInPandas(
            fit_group, f"{key} string, observations bigint, solution array<double>"
        )
    )


def solve_simplex_qp(
    hessian: np.ndarray, linear_term: np.ndarray, group_ids: Sequence[int]
) -> np.ndarray:
    """Minimise `x @ hessian @ x / 2 - linear_term @ x` with `x >= 0` summing to 1 per group.

    Uses the primal active-set method: solve with the active variables fixed at 0, then fix one that
    would turn negative or free one with a negative Lagrange multiplier, until neither applies.
    """
    num_vars = len(linear_term)
    membership = np.equal.outer(np.unique(group_ids), group_ids).astype(float)
    scale = max(np.trace(hessian), _TOLERANCE)
    hessian = hessian / scale + _TOLERANCE * np.eye(num_vars)
    linear_term = linear_term / scale
    kkt_matrix = np.block(
        [[hessian, membership.T], [membership, np.zeros((len(membership),) * 2)]]
    )
    rhs = np.concatenate([linear_term, np.ones(len(membership))])

    shares = 1 / (membership.sum(axis=1) @ membership)
    is_free = np.ones(len(rhs), dtype=bool)
    for _ in range(50 * num_vars):
        optimum = np.zeros(len(rhs))
        optimum[is_free] = np.linalg.solve(
            kkt_matrix[np.ix_(is_free, is_free)], rhs[is_free]
        )
        negative_idx = np.flatnonzero(optimum[:num_vars] < 0)
        if len(negative_idx):
            step_sizes = shares[negative_idx] / (
                shares[negative_idx] - optimum[negative_idx]
            )
            shares = np.maximum(
                shares + step_sizes.min() * (optimum[:num_vars] - shares), 0
            )
            is_free[negative_idx[step_sizes.argmin()]] = False
            continue
        shares = optimum[:num_vars]
        multipliers = np.where(is_free, 0, kkt_matrix @ optimum - rhs)
        if multipliers.min() >= -_TOLERANCE:
            return shares / (membership @ shares @ membership)
        is_free[multipliers.argmin()] = True
    raise ArithmeticError("The shares did not settle on an optimum")
