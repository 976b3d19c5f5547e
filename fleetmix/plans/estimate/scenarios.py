"""Compare the baseline estimate with estimates under alternative assumptions.

Scenarios branch after the records are aggregated, so any number of them share a single scan.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import null_to_nan, finite_or_null
from fleetmix.functions.sql import with_columns, aliased_exprs, literal
from fleetmix.operators.reshape import unpivot_non_null
from fleetmix.plans.estimate import model
from fleetmix.plans.lines import (
    filter_fuel_for_estimate,
    filter_types_for_estimate,
    union_sources,
)
from fleetmix.sources.tables import read_sources
from fleetmix.vocabulary import ESTIMATE_KEY, STATE_YEAR_KEY

_SCENARIO_KEY = ("scenario", *STATE_YEAR_KEY)


def compare_scenarios(
    totals: DataFrame, scenarios: Iterable[str], cells_of: str | None = None
) -> DataFrame:
    """Run the estimate for each scenario and pivot the results into one column per scenario.

    `totals` has `scenario`, `ano`, `uf`, `label` (a fuel class or type) and `vehicles`. The result
    has the keys present in the scenario `cells_of`, or by default those present in any scenario.
    """
    wide_totals = model.to_wide_totals(
        model.pivot_totals(totals.repartition("ano"), _SCENARIO_KEY)
    )
    scaled = model.scale_type_totals(
        model.add_correction_factor(wide_totals, ["scenario", "ano"])
    )
    columns = {name: _scenario_value_expr(name, "qtde") for name in scenarios}
    include_expr = (
        "true" if cells_of is None else _scenario_value_expr(cells_of, "true")
    )
    return (
        model.allocate_and_unpivot(scaled, _SCENARIO_KEY)
        .groupBy(*ESTIMATE_KEY)
        .agg(*aliased_exprs(**columns, wanted=include_expr))
        .filter("wanted")
        .drop("wanted")
    )


def compare_before_and_after(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Return the estimate before and after an edit to the sources, with each cell's `change`.

    The `edit` column marks each input record as `kept`, `removed` or `added`.
    """
    keys = [*STATE_YEAR_KEY, "edit"]
    totals = (
        union_sources(
            filter_fuel_for_estimate(fuel), filter_types_for_estimate(types), keys
        )
        .groupBy(*keys, "label")
        .agg(*aliased_exprs(vehicles=f"sum({null_to_nan('vehicles')})"))
    )
    scenario_exprs = "IF(edit = 'added', NULL, 'qtde_before'), IF(edit = 'removed', NULL, 'qtde_after')"
    scenario_totals = with_columns(
        totals, scenario=f"explode(array_compact(array({scenario_exprs})))"
    )
    comparison = compare_scenarios(scenario_totals, ["qtde_before", "qtde_after"])
    return with_columns(comparison, change="qtde_after - qtde_before")


def find_changed_cells(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Return the rows of `compare_before_and_after` that differ, using null-safe comparison."""
    return compare_before_and_after(fuel, types).filter(
        "NOT qtde_before <=> qtde_after"
    )


def estimate_skipping_blanks(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Estimate `qtde` ignoring records with a blank count, alongside the baseline `strict_qtde`."""
    sum_exprs = {
        "qtde": f"sum({finite_or_null('vehicles')})",
        "strict_qtde": f"sum({null_to_nan('vehicles')})",
    }
    keys = [*STATE_YEAR_KEY, "label"]
    records = union_sources(
        filter_fuel_for_estimate(fuel), filter_types_for_estimate(types), STATE_YEAR_KEY
    )
    aggregated = records.groupBy(*keys).agg(*aliased_exprs(**sum_exprs))
    scenario_totals = unpivot_non_null(
        aggregated, keys, "scenario", "vehicles", {name: name for name in sum_exprs}
    )
    return compare_scenarios(scenario_totals, sum_exprs, cells_of="qtde")


def estimate_with_state_factors(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Estimate `qtde_state` using each `state_factor`, alongside the baseline `qtde_national`."""
    wide_totals = model.build_state_totals(fuel, types).repartition("ano")
    scenario_totals = with_columns(
        wide_totals, scenario="explode(array('state', 'nation'))"
    )
    partition_by = ["scenario", "ano", "IF(scenario = 'state', uf, NULL)"]
    scaled = model.scale_type_totals(
        model.add_correction_factor(scenario_totals, partition_by)
    )
    columns = aliased_exprs(
        state_factor=_scenario_value_expr("state", "factor"),
        qtde_state=_scenario_value_expr("state", "qtde"),
        qtde_national=_scenario_value_expr("nation", "qtde"),
    )
    return (
        model.allocate_and_unpivot(scaled, [*_SCENARIO_KEY, "factor"])
        .groupBy(*ESTIMATE_KEY)
        .agg(*columns)
    )


def fleet_skipping_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet ignoring blank counts, so that they do not propagate as nulls."""
    return estimate_skipping_blanks(*read_sources(spark, data_dir))


def fleet_with_state_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fleet estimated with per-state factors against the national-factor baseline."""
    return estimate_with_state_factors(*read_sources(spark, data_dir))


def _scenario_value_expr(scenario: str, value_expr: str) -> str:
    return f"max(IF(scenario = {literal(scenario)}, {value_expr}, NULL))"
