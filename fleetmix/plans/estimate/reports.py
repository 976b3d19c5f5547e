"""Subtotal, reconciliation and diagnostic reports for the fleet estimate."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import strict_row_sum, sum_or_zero, row_sum, strict_sum
from fleetmix.functions.sql import with_columns, aliased_exprs, literal, window_clause
from fleetmix.operators.reshape import unstack
from fleetmix.plans.estimate import model
from fleetmix.sources.tables import read_sources
from fleetmix.vocabulary import (
    ESTIMATE_KEY,
    FUEL_COLUMNS,
    TYPE_FUEL_PAIRS,
    STATE_YEAR_KEY,
    TYPE_COLUMNS,
)


def compute_subtotals(estimate: DataFrame) -> DataFrame:
    """Aggregate each year over all grouping sets of state, type and fuel.

    `level` is the grouping ID: it adds 4 if states are rolled up, 2 for types and 1 for fuels.
    `qtde` is null if any cell is null, while `known_qtde` ignores null cells.
    """
    grouping_sets = [
        ["ano", *state_key, *type_key, *fuel_key]
        for state_key in (["uf"], [])
        for type_key in (["tipo"], [])
        for fuel_key in (["combustivel"], [])
    ]
    measures = {
        "cells": "count(*)",
        "null_cells": "count_if(qtde IS NULL)",
        "qtde": strict_sum("qtde"),
        "known_qtde": sum_or_zero("qtde"),
    }
    totals = estimate.groupingSets(grouping_sets, *ESTIMATE_KEY).agg(
        *aliased_exprs(level="int(grouping_id())", **measures)
    )
    return totals.select("ano", "level", "uf", "tipo", "combustivel", *measures)


def compute_conservation_gaps(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Reconcile each source fuel total (`tallied`) with the vehicles `allocated` to that fuel."""

    def build_comparison_exprs(column: str) -> dict[str, str]:
        cell_columns = [
            pair.cell for pair in TYPE_FUEL_PAIRS if pair.fuel_column == column
        ]
        return {
            "combustivel": literal(FUEL_COLUMNS[column]),
            "tallied": column,
            "allocated": f"IF(has_automovel, {row_sum(cell_columns)}, NULL)",
            "null_cells": f"IF(has_automovel, {_count_matching_cells(cell_columns, 'IS NULL')}, 0L)",
        }

    allocated = model.allocate_fuels(model.build_corrected_totals(fuel, types))
    by_fuel = unstack(
        allocated, STATE_YEAR_KEY, map(build_comparison_exprs, FUEL_COLUMNS)
    ).filter("tallied IS NOT NULL")
    return with_columns(by_fuel, gap="allocated - tallied")


def compute_diagnostics(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Report null and negative cells, flex caps and residual diesel per estimated state-year."""
    cell_columns = [pair.cell for pair in TYPE_FUEL_PAIRS]
    return model.allocate_fuels(
        model.build_corrected_totals(fuel, types).filter("has_automovel")
    ).select(
        *STATE_YEAR_KEY,
        *aliased_exprs(
            null_cells=_count_matching_cells(cell_columns, "IS NULL"),
            negative_cells=_count_matching_cells(cell_columns, "< 0"),
        ),
        "car_flex_capped",
        "utility_flex_capped",
        "residual_diesel",
    )


def compute_factor_influence(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Compute each state's leave-one-out factor and its difference from the year's factor.

    `voids_year` flags the states whose blank type counts make the year's factor null.
    """
    wide_totals = model.build_state_totals(fuel, types)
    state_totals = wide_totals.select(
        *STATE_YEAR_KEY,
        *aliased_exprs(
            fuel_total=row_sum(FUEL_COLUMNS),
            type_total=row_sum(TYPE_COLUMNS),
            voids_year=model.HAS_NULL_TYPE_TOTAL,
        ),
    ).filter("voids_year OR coalesce(fuel_total, type_total) IS NOT NULL")

    def build_factor_expr(window_frames: list[str]) -> str:
        windows = [
            window_clause(["ano"], ["uf"], f"ROWS BETWEEN {frame}")
            for frame in window_frames
        ]
        fuel_sum, type_sum, null_state_count = (
            row_sum([f"sum({value}) {window}" for window in windows])
            for value in ("fuel_total", "type_total", "int(voids_year)")
        )
        return f"IF({null_state_count} > 0, NULL, try_divide({fuel_sum}, {type_sum}))"

    factors = with_columns(
        state_totals,
        factor=build_factor_expr(["UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"]),
        factor_without=build_factor_expr(
            [
                "UNBOUNDED PRECEDING AND 1 PRECEDING",
                "1 FOLLOWING AND UNBOUNDED FOLLOWING",
            ]
        ),
    )
    return with_columns(factors, influence="factor - factor_without")


def fleet_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimate with all subtotals, from individual cells to the national total."""
    return compute_subtotals(model.estimate_fleet(*read_sources(spark, data_dir)))


def fuel_conservation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the deviation from the source fuel totals due to caps, rounding and null cells."""
    return compute_conservation_gaps(*read_sources(spark, data_dir))


def estimate_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which allocation caps each state-year hit, and its null and negative cell counts."""
    return compute_diagnostics(*read_sources(spark, data_dir))


def state_factor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which states shift each year's correction factor or make it null."""
    return compute_factor_influence(*read_sources(spark, data_dir))


def _count_matching_cells(cell_columns: list[str], predicate: str) -> str:
    return strict_row_sum(
        f"IF({column} {predicate}, 1L, 0L)" for column in cell_columns
    )
