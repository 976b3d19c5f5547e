"""Reconcile municipal counts with totals from the other source or from the state."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import row_sum, round_half_even
from fleetmix.functions.series import lag_year
from fleetmix.functions.sql import with_columns, aliased_exprs, window_clause
from fleetmix.operators.distribution import redistribute_excess
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize
from fleetmix.operators.raking import rake_across_rows
from fleetmix.operators.reshape import unpivot_non_null
from fleetmix.plans.estimate.model import FLEX_TYPE_COLUMNS
from fleetmix.plans.lines import (
    compute_municipal_fleet_sizes,
    pivot_municipal_sources,
    filter_valid_types,
)
from fleetmix.sources.tables import read_sources
from fleetmix.vocabulary import FUEL_COLUMNS, MUNICIPALITY_YEAR_KEY, STATE_YEAR_KEY


def scale_type_records(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Scale each valid type record by the fuel-to-type ratio at the finest level available."""
    fleet_sizes = materialize(compute_municipal_fleet_sizes(fuel, types))
    state_totals = fleet_sizes.groupBy(*STATE_YEAR_KEY).agg(
        *aliased_exprs(fuel="sum(fuel_total)", types="sum(type_total)")
    )
    fallback_ratios = state_totals.select(
        *STATE_YEAR_KEY,
        *aliased_exprs(
            state=_safe_ratio_expr("fuel", "types"),
            nation=_safe_ratio_expr(
                f"sum(fuel) {window_clause(['ano'])}",
                f"sum(types) {window_clause(['ano'])}",
            ),
        ),
    )
    municipal_ratios = with_columns(
        fleet_sizes, municipality=_safe_ratio_expr("fuel_total", "type_total")
    )
    ratios = lookup_join(municipal_ratios, fallback_ratios, STATE_YEAR_KEY)
    basis_expr = """CASE WHEN municipality IS NOT NULL THEN 'municipality'
        WHEN state IS NOT NULL THEN 'state' WHEN nation IS NOT NULL THEN 'nation' END"""
    factors = ratios.filter("type_total IS NOT NULL").select(
        *MUNICIPALITY_YEAR_KEY,
        *aliased_exprs(
            basis=basis_expr, factor="coalesce(municipality, state, nation)"
        ),
    )
    records = filter_valid_types(types).select(*MUNICIPALITY_YEAR_KEY, "tipo", "qtde")
    return with_columns(
        lookup_join(records, factors, MUNICIPALITY_YEAR_KEY),
        scaled=round_half_even("qtde * factor"),
    )


def carry_fuel_mix_forward(
    municipal_totals: DataFrame, iterations: int = 10
) -> DataFrame:
    """Rake last year's municipal fuel counts to this year's fleet sizes and state totals."""
    lag_exprs = aliased_exprs(
        **{f"{name}_before": lag_year(name) for name in FUEL_COLUMNS}
    )
    with_lags = materialize(
        municipal_totals.select(
            *MUNICIPALITY_YEAR_KEY, "type_total", *FUEL_COLUMNS, *lag_exprs
        )
    )
    targets = {name: f"{name}_in_state" for name in FUEL_COLUMNS}
    state_totals = with_lags.groupBy(*STATE_YEAR_KEY).agg(
        *aliased_exprs(**{t: f"sum({n})" for n, t in targets.items()})
    )
    seed_exprs = {
        name: f"IF({name}_before > 0 AND {target} > 0, {name}_before, NULL)"
        for name, target in targets.items()
    }
    seed_table = lookup_join(
        with_lags.filter("type_total > 0"), state_totals, STATE_YEAR_KEY
    ).select(
        *MUNICIPALITY_YEAR_KEY,
        "type_total",
        *targets.values(),
        *aliased_exprs(**seed_exprs),
    )
    fitted = rake_across_rows(
        seed_table, STATE_YEAR_KEY, "type_total", targets, iterations
    )
    return unpivot_non_null(
        fitted, MUNICIPALITY_YEAR_KEY, "combustivel", "quantidade", FUEL_COLUMNS
    )


def redistribute_excess_flex(municipal_totals: DataFrame) -> DataFrame:
    """Cap flex counts at each municipality's cars and utility vehicles; redistribute the excess."""
    flex_counts = municipal_totals.select(
        *MUNICIPALITY_YEAR_KEY,
        *aliased_exprs(claim="flex", cap=row_sum(FLEX_TYPE_COLUMNS)),
    )
    return redistribute_excess(
        flex_counts.filter("claim > 0 AND cap > 0"), STATE_YEAR_KEY, "claim", "cap"
    )


def scale_to_local_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale type records to the municipal fuel total, falling back to the state or national one."""
    return scale_type_records(*read_sources(spark, data_dir))


def rake_to_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update last year's municipal fuel counts when only this year's state totals are reliable."""
    return carry_fuel_mix_forward(
        pivot_municipal_sources(*read_sources(spark, data_dir))
    )


def spread_capped_flex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute flex vehicles above a municipality's cap across the rest of its state."""
    return redistribute_excess_flex(
        pivot_municipal_sources(*read_sources(spark, data_dir))
    )


def _safe_ratio_expr(numerator: str, denominator: str) -> str:
    return (
        f"IF({numerator} > 0 AND {denominator} > 0, {numerator} / {denominator}, NULL)"
    )
