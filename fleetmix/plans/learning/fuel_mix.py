"""Regression models that predict a municipality's fuel mix from its vehicle type mix."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import strict_row_sum, quantized_median, or_zero
from fleetmix.functions.sql import with_columns, aliased_exprs, window_clause, recode
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.least_squares import fit_per_group, solve_simplex_qp
from fleetmix.operators.lineage import materialize_with_metrics
from fleetmix.operators.reshape import unpivot_measures, unstack
from fleetmix.plans.lines import pivot_municipal_sources, get_pair_labels, shares
from fleetmix.sources.tables import read_sources
from fleetmix.vocabulary import (
    FUEL_COLUMNS,
    TYPE_FUEL_PAIRS,
    MUNICIPALITY_KEY,
    MUNICIPALITY_YEAR_KEY,
    STATE_YEAR_KEY,
    TYPE_COLUMNS,
)

# About a fifth of the municipalities are held out, with all of their years.
HOLDOUT_CONDITION = "length(municipio) % 5 = 0"

RIDGE_PENALTY = 0.01
STATE_PRIOR_MUNICIPALITIES = 2
_MIN_SHARE = 1e-9


def fit_fuel_rates(municipal_totals: DataFrame) -> DataFrame:
    """Fit each vehicle type's yearly fuel split to the observed municipal fuel shares.

    The rates are the exact least-squares solution, constrained to be non-negative and to sum to
    one for each type.
    """
    type_indices = [
        list(TYPE_COLUMNS).index(pair.type_column) for pair in TYPE_FUEL_PAIRS
    ]
    fuel_indices = [
        list(FUEL_COLUMNS).index(pair.fuel_column) for pair in TYPE_FUEL_PAIRS
    ]

    def solve(type_by_type: np.ndarray, type_by_fuel: np.ndarray) -> np.ndarray:
        hessian = type_by_type[np.ix_(type_indices, type_indices)] * np.equal.outer(
            fuel_indices, fuel_indices
        )
        return solve_simplex_qp(
            hessian, type_by_fuel[type_indices, fuel_indices], type_indices
        )

    models = fit_per_group(
        municipal_totals.filter("fuel_total > 0 AND type_total > 0"),
        "ano",
        list(shares(TYPE_COLUMNS, "type_total").values()),
        list(shares(FUEL_COLUMNS, "fuel_total").values()),
        solve,
    )
    rate_exprs = (
        {
            **get_pair_labels(pair),
            "rate": f"solution[{index}]",
            "municipalities": "observations",
        }
        for index, pair in enumerate(TYPE_FUEL_PAIRS)
    )
    return unstack(models, ["ano"], rate_exprs)


def predict_fuel_shares(
    municipal_totals: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Return the `predicted` and `actual` share of each fuel class wherever type data exists.

    A municipality-year's `role` is `missing` if it has no fuel data, `test` if it matches
    `holdout_condition`, and `train` otherwise. The model is fitted on train rows only: a ridge
    regression per year on the municipality's median type shares, plus a bias correction from its
    state's median residual in that year.
    """
    examples = materialize_with_metrics(
        _build_features(municipal_totals, holdout_condition),
        years="collect_set(ano)",
        trained="collect_set(IF(role = 'train', ano, NULL))",
    )
    train = examples.frame.filter("role = 'train'")
    models = fit_per_group(
        train, "ano", list(TYPE_COLUMNS), list(FUEL_COLUMNS), _fit_ridge
    )
    with_model = lookup_join(
        with_columns(
            examples.frame, model_year=_nearest_trained_year_expr(**examples.metrics)
        ),
        models.selectExpr("ano AS model_year", "solution"),
        ["model_year"],
    )
    fitted = with_columns(
        with_model,
        **{f"{name}_fit": _linear_prediction_expr(name) for name in FUEL_COLUMNS},
    )

    shrinkage_factor = f"count(*) / (count(*) + {STATE_PRIOR_MUNICIPALITIES})"
    bias_exprs = {
        f"{n}_bias": f"{quantized_median(f'({n} - {n}_fit)')} * {shrinkage_factor}"
        for n in FUEL_COLUMNS
    }
    state_biases = (
        fitted.filter("role = 'train'")
        .groupBy(*STATE_YEAR_KEY)
        .agg(*aliased_exprs(**bias_exprs))
    )
    weight_exprs = {
        f"{name}_weight": f"greatest({name}_fit + {or_zero(f'{name}_bias')}, {_MIN_SHARE})"
        for name in FUEL_COLUMNS
    }
    return unpivot_measures(
        with_columns(
            lookup_join(fitted, state_biases, STATE_YEAR_KEY),
            **weight_exprs,
            all_weights=strict_row_sum(weight_exprs),
        ),
        MUNICIPALITY_YEAR_KEY,
        "combustivel",
        FUEL_COLUMNS,
        lambda name: {
            "role": "role",
            "actual": name,
            "predicted": f"{name}_weight / all_weights",
        },
    )


def learn_fuel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each type's yearly fuel split from the source data, as a check on the fixed rules."""
    return fit_fuel_rates(pivot_municipal_sources(*read_sources(spark, data_dir)))


def predict_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fuel shares from vehicle types, for municipalities with or without fuel data."""
    return predict_fuel_shares(pivot_municipal_sources(*read_sources(spark, data_dir)))


def _build_features(municipal_totals: DataFrame, holdout_condition: str) -> DataFrame:
    """Return fuel shares and type shares, the latter as medians across years to resist outliers."""
    role_expr = (
        f"IF(fuel_total > 0, IF({holdout_condition}, 'test', 'train'), 'missing')"
    )
    median_shares = {
        name: f"median({share}) {window_clause(MUNICIPALITY_KEY)} + {_MIN_SHARE}"
        for name, share in shares(TYPE_COLUMNS, "type_total").items()
    }
    examples = municipal_totals.filter("type_total > 0").select(
        *MUNICIPALITY_YEAR_KEY,
        *aliased_exprs(
            role=role_expr, **shares(FUEL_COLUMNS, "fuel_total"), **median_shares
        ),
    )
    return with_columns(examples, **shares(TYPE_COLUMNS, strict_row_sum(TYPE_COLUMNS)))


def _fit_ridge(type_by_type: np.ndarray, type_by_fuel: np.ndarray) -> np.ndarray:
    """Return each fuel's type coefficients, shrunk towards the mean fuel mix where data is sparse."""
    mean_mix = type_by_fuel.sum(axis=0) / type_by_fuel.sum()
    regularized_gram = type_by_type + RIDGE_PENALTY * np.eye(len(type_by_type))
    return np.linalg.solve(regularized_gram, type_by_fuel + RIDGE_PENALTY * mean_mix).T


def _linear_prediction_expr(fuel_column: str) -> str:
    offset = list(FUEL_COLUMNS).index(fuel_column) * len(TYPE_COLUMNS)
    return strict_row_sum(
        f"{name} * get(solution, {index})"
        for index, name in enumerate(TYPE_COLUMNS, offset)
    )


def _nearest_trained_year_expr(years: list[str], trained: list[str]) -> str:
    """Return SQL that maps `ano` to the nearest year with train rows, which may be itself."""
    if not trained:
        return "ano"
    years_by_model_year = defaultdict(list)
    for year in years:
        years_by_model_year[
            min(sorted(trained), key=lambda candidate: abs(int(candidate) - int(year)))
        ].append(year)
    return recode("ano", years_by_model_year)
