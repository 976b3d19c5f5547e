"""Expose each intermediate step of the estimate as a table, for tracing how a figure is derived."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import finite_or_null, strict_sum
from fleetmix.functions.sql import with_columns, aliased_exprs, literal
from fleetmix.operators.reshape import unpivot_measures, unstack
from fleetmix.plans.estimate import model
from fleetmix.plans.lines import (
    IS_KEPT_TYPE,
    filter_fuel_for_estimate,
    get_pair_labels,
    drop_placeholder_states,
)
from fleetmix.sources.tables import FUEL, TYPES, read_sources
from fleetmix.vocabulary import TYPE_FUEL_PAIRS, STATE_YEAR_KEY, TYPE_COLUMNS


def compute_fuel_totals(fuel: DataFrame) -> DataFrame:
    """Sum vehicles per year, state and fuel class, dropping groups that contain a blank count."""
    grouped = filter_fuel_for_estimate(fuel).groupBy(*STATE_YEAR_KEY, "combustivel")
    return grouped.agg(*aliased_exprs(quantidade=strict_sum("quantidade"))).filter(
        "quantidade IS NOT NULL"
    )


def compute_type_totals(types: DataFrame) -> DataFrame:
    """Sum vehicles per year, state and included type. A total is null if any count is blank."""
    grouped = types.filter(IS_KEPT_TYPE).groupBy(*STATE_YEAR_KEY, "tipo")
    return grouped.agg(*aliased_exprs(qtde=strict_sum("qtde")))


def compute_yearly_factors(wide_totals: DataFrame) -> DataFrame:
    """Roll state totals up to both national totals and their ratio, for each year with fuel data."""
    factors = model.add_correction_factor(wide_totals).filter("fuel_fleet IS NOT NULL")
    columns = aliased_exprs(
        qtde_comb="fuel_fleet", qtde_tipo="type_fleet", fator_correcao_frota="factor"
    )
    return factors.select("ano", *columns).distinct()


def compute_pair_coverage(wide_totals: DataFrame) -> DataFrame:
    """For each of the twenty valid pairs, count the rows that report both its type and its fuel."""
    count_exprs = {
        pair.cell: f"count_if(has_{pair.type_column} AND {pair.fuel_column} IS NOT NULL)"
        for pair in TYPE_FUEL_PAIRS
    }
    row_exprs = (
        {**get_pair_labels(p), "cell": literal(p.cell), "state_years": p.cell}
        for p in TYPE_FUEL_PAIRS
    )
    return unstack(wide_totals.agg(*aliased_exprs(**count_exprs)), [], row_exprs)


def summarize_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fuel source by year, state and fuel class."""
    return compute_fuel_totals(FUEL.read(spark, data_dir))


def drop_unknown_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type records excluding placeholder states, with blank counts as null."""
    return with_columns(
        drop_placeholder_states(TYPES.read(spark, data_dir)),
        qtde=finite_or_null("qtde"),
    )


def summarize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the type source by year, state and included type, excluding placeholder states."""
    return compute_type_totals(drop_placeholder_states(TYPES.read(spark, data_dir)))


def correction_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's ratio of the national fuel total to the national type total."""
    return compute_yearly_factors(
        model.build_state_totals(*read_sources(spark, data_dir))
    )


def type_fuel_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid type and fuel pairs with the number of state-years that report both."""
    return compute_pair_coverage(
        model.build_state_totals(*read_sources(spark, data_dir))
    )


def apply_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each state's type totals by the year's factor and round to whole vehicles."""
    return _unpivot_by_type(
        _load_corrected_totals(spark, data_dir),
        TYPE_COLUMNS,
        lambda column: {"qtde": column},
    )


def electric_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each light type's share of its state's light fleet, used to allocate electrics."""

    def build_share_exprs(column: str) -> dict[str, str]:
        return {
            "soma_auto": "light_fleet",
            "prop_eletrico": f"try_divide({column}, light_fleet)",
        }

    return _unpivot_by_type(
        model.deduct_electric(_load_corrected_totals(spark, data_dir)),
        model.LIGHT_TYPE_COLUMNS,
        build_share_exprs,
    )


def remove_electric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each scaled type total into non-electric and electric vehicles."""

    def build_split_exprs(column: str) -> dict[str, str]:
        combustion = (
            f"{column}_combustion" if column in model.LIGHT_TYPE_COLUMNS else column
        )
        return {"quantidade": combustion, "eletrico": f"{column} - {combustion}"}

    return _unpivot_by_type(
        model.deduct_electric(_load_corrected_totals(spark, data_dir)),
        TYPE_COLUMNS,
        build_split_exprs,
    )


def recover_electric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the electric vehicle count of each light type per state and year."""
    wide_totals = model.deduct_electric(_load_corrected_totals(spark, data_dir))
    return _unpivot_by_type(
        wide_totals,
        model.LIGHT_TYPE_COLUMNS,
        lambda column: {"eletrico": f"{column}_eletrico"},
    )


def allocate_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each state's utility vehicles to flex, gasoline and electric."""
    allocated = model.fuel_utility_vehicles(
        model.deduct_electric(_load_corrected_totals(spark, data_dir))
    )
    return _select_cells(allocated, ["utilitario"], ["flex", "gasolina", "eletrico"])


def allocate_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each state's cars to flex, gasoline, ethanol, natural gas and electric."""
    allocated = model.fuel_cars(
        model.deduct_electric(_load_corrected_totals(spark, data_dir))
    )
    return _select_cells(
        allocated, ["automovel"], ["flex", "gasolina", "alcool", "gnv", "eletrico"]
    )


def allocate_light_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each state's pickups and vans to diesel, gasoline and electric."""
    allocated = model.fuel_light_trucks(
        model.deduct_electric(_load_corrected_totals(spark, data_dir))
    )
    return _select_cells(
        allocated, model.LIGHT_TRUCK_COLUMNS, ["diesel", "gasolina", "eletrico"]
    )


def assign_single_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each state's trucks and buses to diesel and its two-wheelers to gasoline."""
    pairs = model.SINGLE_FUEL_PAIRS
    allocated = model.fuel_single_fuel_types(_load_corrected_totals(spark, data_dir))
    reported = _filter_reporting_types(allocated, [pair.type_column for pair in pairs])
    return reported.select(*STATE_YEAR_KEY, *(pair.cell for pair in pairs))


def assemble_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final estimate as a single lazy plan, without publishing it."""
    return model.estimate_fleet(*read_sources(spark, data_dir))


def _load_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_corrected_totals(*read_sources(spark, data_dir))


def _unpivot_by_type(
    wide_totals: DataFrame,
    type_columns: Iterable[str],
    build_measures: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Unpivot to one row per state-year and reported type, with the given measures."""

    def build_measures_with_flag(column: str) -> dict[str, str]:
        return {"reported": f"has_{column}", **build_measures(column)}

    labels = {column: TYPE_COLUMNS[column] for column in type_columns}
    unpivoted = unpivot_measures(
        wide_totals, STATE_YEAR_KEY, "tipo", labels, build_measures_with_flag
    )
    return unpivoted.filter("reported").drop("reported")


def _filter_reporting_types(
    wide_totals: DataFrame, type_columns: Iterable[str]
) -> DataFrame:
    return wide_totals.filter(" OR ".join(f"has_{column}" for column in type_columns))


def _select_cells(
    allocated: DataFrame, type_columns: Iterable[str], fuel_columns: Iterable[str]
) -> DataFrame:
    cell_columns = (
        f"{column}_{fuel}" for fuel in fuel_columns for column in type_columns
    )
    return _filter_reporting_types(allocated, type_columns).select(
        *STATE_YEAR_KEY, *cell_columns
    )
