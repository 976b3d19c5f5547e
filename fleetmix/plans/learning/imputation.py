"""Imputation of municipal type totals that are unknown because of a missing count."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import (
    null_to_nan,
    finite_or_null,
    quantized_median,
    is_missing,
    or_zero,
    row_median,
)
from fleetmix.functions.series import YEAR_WINDOW, lag_year
from fleetmix.functions.sql import with_columns, aliased_exprs, window_clause
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize
from fleetmix.operators.reshape import pivot_sums, unpivot_measures
from fleetmix.plans.lines import HAS_PLACE_AND_YEAR, filter_types_for_estimate
from fleetmix.sources.tables import TYPES
from fleetmix.vocabulary import MUNICIPALITY_YEAR_KEY, TYPE_COLUMNS

HOLD_OUT_ONE_IN = 20


def impute_type_totals(
    types: DataFrame, hold_out_one_in: int | None = HOLD_OUT_ONE_IN
) -> DataFrame:
    """Return an `imputed` value for each municipal type total whose `role` is `blank` or `test`.

    Test totals are valid values held out from the model, so its error can be measured on `actual`.

    The model uses each total's log offset (`standing`) from a national index for its type and year.
    The offset is interpolated along the municipality's time series. It falls back to the median
    offset of the other types in that municipality and year, then to zero (the average municipality).
    """
    totals = _prepare_municipal_totals(types, hold_out_one_in)
    offset_exprs = {
        f"{name}_standing": f"{name}_level - {name}_index" for name in TYPE_COLUMNS
    }
    with_offsets = with_columns(
        lookup_join(totals, _compute_national_index(totals), ["ano"]), **offset_exprs
    )

    def build_interpolation_inputs(name: str) -> dict[str, str]:
        point = f"struct(int(ano) AS year, {name}_standing AS standing)"
        observed_point = f"IF({name}_standing IS NULL, NULL, {point})"
        return {
            "role": f"{name}_role",
            "actual": finite_or_null(name),
            "index": f"{name}_index",
            "earlier": f"lag({observed_point}) IGNORE NULLS {YEAR_WINDOW}",
            "later": f"lead({observed_point}) IGNORE NULLS {YEAR_WINDOW}",
        }

    with_offsets = with_columns(with_offsets, alongside=row_median(offset_exprs))
    unpivoted = unpivot_measures(
        with_offsets,
        [*MUNICIPALITY_YEAR_KEY, "alongside"],
        "tipo",
        TYPE_COLUMNS,
        build_interpolation_inputs,
    )
    fraction = "(int(ano) - earlier.year) / (later.year - earlier.year)"
    interpolated = (
        f"earlier.standing + (later.standing - earlier.standing) * {fraction}"
    )
    offset = (
        f"coalesce({interpolated}, earlier.standing, later.standing, alongside, 0D)"
    )
    imputed = aliased_exprs(imputed=f"greatest(expm1(index + {offset}), 0D)")
    return unpivoted.filter("role IS NOT NULL").select(
        *MUNICIPALITY_YEAR_KEY, "tipo", "role", "actual", *imputed
    )


def impute_blank_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute municipal type totals that include a missing count, plus a holdout set for testing."""
    return impute_type_totals(TYPES.read(spark, data_dir))


def _prepare_municipal_totals(
    types: DataFrame, hold_out_one_in: int | None
) -> DataFrame:
    """Return each type's total and role, plus log level and growth unless missing or held out."""
    role_and_level_exprs, growth_exprs = {}, {}
    for name, label in TYPE_COLUMNS.items():
        split_key = f"(int(ano) + length(municipio) + {len(label)})"
        holdout_condition = (
            f"{split_key} % {hold_out_one_in} = 0" if hold_out_one_in else "false"
        )
        role_and_level_exprs[
            f"{name}_role"
        ] = f"""CASE WHEN {name} IS NULL THEN NULL
            WHEN {is_missing(name)} THEN 'blank' WHEN {holdout_condition} THEN 'test' END"""
        role_and_level_exprs[f"{name}_level"] = (
            f"IF({name}_role IS NULL, log1p({name}), NULL)"
        )
        growth_exprs[f"{name}_growth"] = f"{name}_level - {lag_year(f'{name}_level')}"

    records = (
        filter_types_for_estimate(types)
        .filter(HAS_PLACE_AND_YEAR)
        .filter(f"qtde >= 0 OR {is_missing('qtde')}")
    )
    sums = pivot_sums(
        records, MUNICIPALITY_YEAR_KEY, "tipo", null_to_nan("qtde"), TYPE_COLUMNS
    )
    return materialize(
        with_columns(with_columns(sums, **role_and_level_exprs), **growth_exprs)
    )


def _compute_national_index(totals: DataFrame) -> DataFrame:
    """Return cumulative median growth per type, shifted to the average municipality's log level."""
    agg_exprs = {f"{name}_level": f"avg({name}_level)" for name in TYPE_COLUMNS}
    agg_exprs |= {
        f"{name}_growth": quantized_median(f"{name}_growth") for name in TYPE_COLUMNS
    }
    yearly = unpivot_measures(
        totals.groupBy("ano").agg(*aliased_exprs(**agg_exprs)),
        ["ano"],
        "tipo",
        TYPE_COLUMNS,
        lambda name: {"level": f"{name}_level", "growth": or_zero(f"{name}_growth")},
    )
    cumulative = with_columns(
        yearly, chain=f"sum(growth) {window_clause(['tipo'], ['ano'])}"
    )
    shifted = with_columns(
        cumulative, shift=or_zero(f"avg(level - chain) {window_clause(['tipo'])}")
    )
    index_columns = {f"{name}_index": label for name, label in TYPE_COLUMNS.items()}
    return pivot_sums(shifted, ["ano"], "tipo", "chain + shift", index_columns)
