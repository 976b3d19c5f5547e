"""Fuel transition trends: leading fuels, shift-share decomposition and electric adoption."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.calendar import format_year
from fleetmix.functions.counts import or_zero
from fleetmix.functions.series import YEAR_WINDOW, lag_year
from fleetmix.functions.sql import (
    with_columns,
    aliased_exprs,
    listed,
    literal,
    window_clause,
)
from fleetmix.operators.reshape import unpivot_measures
from fleetmix.plans.lines import pivot_municipal_fuel
from fleetmix.sources.tables import FUEL
from fleetmix.vocabulary import (
    FUEL_COLUMNS,
    MUNICIPALITY_KEY,
    MUNICIPALITY_YEAR_KEY,
    STATE_YEAR_KEY,
)

MIN_YEARS_FOR_CURVE = 3


def find_leading_fuel_streaks(fuel: DataFrame) -> DataFrame:
    """Find streaks of consecutive years in which one fuel class is a municipality's largest."""
    candidate_exprs = (
        f"named_struct('behind', -{or_zero(column)}, 'label', {literal(label)})"
        for column, label in FUEL_COLUMNS.items()
    )
    leading_fuels = (
        pivot_municipal_fuel(fuel)
        .filter("fuel_total > 0")
        .select(
            *MUNICIPALITY_YEAR_KEY,
            *aliased_exprs(combustivel=f"least({listed(candidate_exprs)}).label"),
        )
    )
    with_start_flag = with_columns(
        leading_fuels, is_new=f"NOT combustivel <=> {lag_year('combustivel')}"
    )
    streaks = (
        with_columns(with_start_flag, spell=f"count_if(is_new) {YEAR_WINDOW}")
        .groupBy(*MUNICIPALITY_KEY, "spell", "combustivel")
        .agg(
            *aliased_exprs(
                first_ano="min(ano)", last_ano="max(ano)", years="int(count(*))"
            )
        )
    )
    previous_fuel = aliased_exprs(
        previous_combustivel=f"lag(combustivel) {window_clause(MUNICIPALITY_KEY, ['spell'])}"
    )
    return streaks.select(
        *MUNICIPALITY_KEY,
        "first_ano",
        "last_ano",
        "combustivel",
        "years",
        *previous_fuel,
    )


def decompose_share_changes(fuel: DataFrame) -> DataFrame:
    """Decompose the yearly change in each fuel class's share of a state's fleet.

    Only municipalities that report in both the current and the previous year are included.
    `share_fixed_weights` weights current municipal shares by the previous year's fleet sizes. Its
    difference from `share_before` is the within-municipality effect, and its difference from
    `share_after` is the between-municipality effect.
    """

    def year_over_year_exprs(column: str) -> dict[str, str]:
        return {
            "part": or_zero(column),
            "part_before": or_zero(lag_year(column)),
            "size": "fuel_total",
            "size_before": lag_year("fuel_total"),
        }

    totals = pivot_municipal_fuel(fuel)
    unpivoted = unpivot_measures(
        totals, STATE_YEAR_KEY, "combustivel", FUEL_COLUMNS, year_over_year_exprs
    )
    panel = unpivoted.filter("size > 0 AND size_before > 0")
    measures = aliased_exprs(
        municipalities="count(*)",
        share_before="sum(part_before) / sum(size_before)",
        share_fixed_weights="sum(part / size * size_before) / sum(size_before)",
        share_after="sum(part) / sum(size)",
    )
    return panel.groupBy(*STATE_YEAR_KEY, "combustivel").agg(*measures)


def fit_adoption_curves(fuel: DataFrame, horizon: int = 5) -> DataFrame:
    """Fit a logistic curve to each municipality's electric share and project it `horizon` years.

    The fit is a linear regression on the log-odds. Adding 0.5 to the numerator and denominator of
    the odds (a continuity correction) keeps years without electric vehicles in the fit.
    """
    observations = with_columns(
        pivot_municipal_fuel(fuel).filter("fuel_total > 0"),
        year="int(ano)",
        electric=or_zero("eletrico"),
        log_odds="ln((electric + 0.5D) / (fuel_total - electric + 0.5D))",
    )
    regressions = observations.groupBy(*MUNICIPALITY_KEY).agg(
        *aliased_exprs(
            years="int(count(*))",
            last_year="max(year)",
            slope="regr_slope(log_odds, year)",
            mean_year="avg(year)",
            mean_log_odds="avg(log_odds)",
        )
    )

    def predicted_share_expr(year: str) -> str:
        return f"1 / (1 + exp(-(mean_log_odds + slope * ({year} - mean_year))))"

    return regressions.filter(f"years >= {MIN_YEARS_FOR_CURVE}").select(
        *MUNICIPALITY_KEY,
        "years",
        *aliased_exprs(
            last_ano=format_year("last_year"),
            odds_growth="exp(slope)",
            fitted_share=predicted_share_expr("last_year"),
            projected_share=predicted_share_expr(f"last_year + {horizon}"),
        ),
    )


def leading_fuel_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's leading-fuel streaks, with the previous leading fuel of each."""
    return find_leading_fuel_streaks(FUEL.read(spark, data_dir))


def fuel_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a state's yearly change in fuel mix into change within and between municipalities."""
    return decompose_share_changes(FUEL.read(spark, data_dir))


def electric_adoption_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every municipality's electric adoption curve and project it five years ahead."""
    return fit_adoption_curves(FUEL.read(spark, data_dir))
