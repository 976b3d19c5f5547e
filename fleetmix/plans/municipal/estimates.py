"""Five methods for estimating a type-by-fuel table for every municipality."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import (
    strict_row_sum,
    null_to_nan,
    or_zero,
    round_half_even,
)
from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.operators.allocation import allocate_greedily, residual
from fleetmix.operators.distribution import apportion
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize
from fleetmix.operators.raking import rake_each_row
from fleetmix.operators.reshape import pivot_sums, unpivot_non_null, unstack
from fleetmix.plans.estimate import model
from fleetmix.plans.lines import (
    HAS_PLACE_AND_YEAR,
    filter_types_for_estimate,
    is_valid_count,
    pivot_municipal_sources,
    pivot_municipal_types,
    get_pair_labels,
)
from fleetmix.sources.tables import read_sources
from fleetmix.vocabulary import (
    ESTIMATE_KEY,
    FUEL_COLUMNS,
    TYPE_FUEL_PAIRS,
    MUNICIPALITY_YEAR_KEY,
    STATE_YEAR_KEY,
    TYPE_COLUMNS,
    Pair,
)

_TOTAL_COLUMNS = (*FUEL_COLUMNS, *TYPE_COLUMNS)
_IN_BOTH_SOURCES = "fuel_total IS NOT NULL AND type_total IS NOT NULL"


def estimate_by_rules(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Run the standard estimate on municipal totals, using the national correction factor."""
    sums = materialize(model.aggregate_sources(fuel, types, MUNICIPALITY_YEAR_KEY))
    state_totals = sums.groupBy(*STATE_YEAR_KEY).agg(
        *aliased_exprs(**{name: f"sum({name})" for name in _TOTAL_COLUMNS})
    )
    factors = (
        model.add_correction_factor(model.to_wide_totals(state_totals))
        .select("ano", "factor")
        .distinct()
    )
    # Fuel records with a null municipality count towards the factor, but not towards municipal totals.
    municipal_totals = with_columns(
        sums, **{name: f"IF(municipio IS NULL, NULL, {name})" for name in FUEL_COLUMNS}
    )
    scaled = model.scale_type_totals(
        lookup_join(model.to_wide_totals(municipal_totals), factors, ["ano"])
    )
    return model.allocate_and_unpivot(scaled, MUNICIPALITY_YEAR_KEY)


def downscale_estimate(estimate: DataFrame, types: DataFrame) -> DataFrame:
    """Apportion each state cell among municipalities, weighted by their count of the cell's type.

    The allocations are integers that sum to the rounded cell value.
    """
    return _apportion_by_totals(estimate, materialize(pivot_municipal_types(types)))


def estimate_and_downscale(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Compute and downscale the standard estimate, scanning the type records only once."""
    records = with_columns(
        filter_types_for_estimate(types),
        usable=f"{is_valid_count('qtde')} AND {HAS_PLACE_AND_YEAR}",
    )
    sums = pivot_sums(
        records,
        [*MUNICIPALITY_YEAR_KEY, "usable"],
        "tipo",
        null_to_nan("qtde"),
        TYPE_COLUMNS,
    )
    totals = materialize(sums)
    all_type_counts = unpivot_non_null(
        totals, STATE_YEAR_KEY, "tipo", "qtde", TYPE_COLUMNS
    )
    return _apportion_by_totals(
        model.estimate_fleet(fuel, all_type_counts), totals.filter("usable")
    )


def _apportion_by_totals(estimate: DataFrame, totals: DataFrame) -> DataFrame:
    join_keys = [*STATE_YEAR_KEY, "tipo"]
    slugs = {name: name for name in TYPE_COLUMNS}
    counts = unpivot_non_null(totals, MUNICIPALITY_YEAR_KEY, "tipo", "weight", slugs)
    weights = with_columns(counts, weight="bigint(rint(weight))").filter("weight > 0")
    state_weights = weights.groupBy(*join_keys).agg(
        *aliased_exprs(total_weight="sum(weight)")
    )
    amounts = with_columns(
        estimate.filter("qtde IS NOT NULL"), amount="bigint(rint(abs(qtde)))"
    )
    cells = amounts.join(state_weights, join_keys)
    allocations = apportion(
        lookup_join(weights, cells, join_keys, "inner"),
        ESTIMATE_KEY,
        tie_break="municipio",
    )
    return allocations.select(
        *MUNICIPALITY_YEAR_KEY,
        "tipo",
        "combustivel",
        *aliased_exprs(qtde="IF(qtde < 0, -received, received)"),
    )


def compute_pair_bounds(municipal_totals: DataFrame) -> DataFrame:
    """Compute each cell's bounds from the municipal totals alone, and flag infeasible ranges."""

    def build_bound_exprs(pair: Pair) -> dict[str, str]:
        other_fuels_total = strict_row_sum(
            other.fuel_column for other in pair.alternatives
        )
        return {
            **get_pair_labels(pair),
            "at_least": f"greatest({pair.type_column} - {other_fuels_total}, 0D)",
            "at_most": f"least({pair.type_column}, {pair.fuel_column})",
        }

    totals = with_columns(
        municipal_totals.filter(_IN_BOTH_SOURCES),
        **{name: or_zero(name) for name in _TOTAL_COLUMNS},
    )
    return with_columns(
        unstack(totals, MUNICIPALITY_YEAR_KEY, map(build_bound_exprs, TYPE_FUEL_PAIRS)),
        conflict="at_least > at_most",
    )


def fit_nonnegative_cells(municipal_totals: DataFrame) -> DataFrame:
    """Fit non-negative integer cells that match the type totals and minimize the fuel total error.

    `misfit` is minimized by matching as many vehicles as possible to a fuel with remaining capacity.
    Greedy allocation achieves that in this order: single-fuel types, which have no alternative; then
    fuels that only some light types can use; then gasoline and electric, which all light types can.
    Unmatched vehicles are assigned to gasoline, or to their type's only fuel.
    """

    def get_allocation_priority(pair: Pair) -> tuple[bool, bool, bool]:
        has_alternatives = bool(pair.alternatives)
        return (
            has_alternatives,
            pair.combustivel in ("Gasolina", "Elétrico"),
            pair.combustivel == "Flex",
        )

    def build_count_expr(pair: Pair) -> str:
        if pair.combustivel != "Gasolina" and pair.alternatives:
            return pair.cell
        return residual(pair.type_column, (other.cell for other in pair.alternatives))

    rounded = {name: round_half_even(or_zero(name)) for name in _TOTAL_COLUMNS}
    capacities = {
        p.cell: (p.type_column, p.fuel_column)
        for p in sorted(TYPE_FUEL_PAIRS, key=get_allocation_priority)
    }
    allocated = allocate_greedily(
        with_columns(municipal_totals.filter(_IN_BOTH_SOURCES), **rounded), capacities
    )
    scored = with_columns(
        allocated,
        unmatched=f"{strict_row_sum(_TOTAL_COLUMNS)} - 2 * {strict_row_sum(capacities)}",
    )
    cells = (
        {**get_pair_labels(p), "qtde": build_count_expr(p), "misfit": "unmatched"}
        for p in TYPE_FUEL_PAIRS
    )
    return with_columns(
        unstack(scored, MUNICIPALITY_YEAR_KEY, cells),
        qtde="bigint(qtde)",
        misfit="bigint(misfit)",
    )


def estimate_by_raking(municipal_totals: DataFrame, iterations: int = 25) -> DataFrame:
    """Rake cells to the fuel and type totals, fitting the type totals last."""
    margins = {
        pair.cell: (pair.fuel_column, pair.type_column) for pair in TYPE_FUEL_PAIRS
    }
    fitted = rake_each_row(
        municipal_totals.filter(_IN_BOTH_SOURCES), margins, iterations
    )
    cells = ({**get_pair_labels(pair), "qtde": pair.cell} for pair in TYPE_FUEL_PAIRS)
    return unstack(fitted, MUNICIPALITY_YEAR_KEY, cells).filter("qtde IS NOT NULL")


def municipal_fleet_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the type-by-fuel estimate for every municipality instead of every state."""
    return estimate_by_rules(*read_sources(spark, data_dir))


def downscale_state_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each state's estimate among its municipalities as integer counts."""
    return estimate_and_downscale(*read_sources(spark, data_dir))


def municipal_pair_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounds the two sources imply for each municipal cell, without any assumptions."""
    return compute_pair_bounds(pivot_municipal_sources(*read_sources(spark, data_dir)))


def nonnegative_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each municipality's fuels to non-negative cells, minimizing the fuel total error."""
    return fit_nonnegative_cells(
        pivot_municipal_sources(*read_sources(spark, data_dir))
    )


def rake_municipal_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each municipality's table by iterative proportional fitting instead of fixed rules."""
    return estimate_by_raking(pivot_municipal_sources(*read_sources(spark, data_dir)))
