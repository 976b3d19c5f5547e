"""Estimate vehicle counts by type and fuel from the marginal totals by type and by fuel.

A single aggregation pivots both sources into a wide table (`sheet`) with one row per area and year.
Each later step adds columns to that table, so the sources are scanned once and no join is needed.
Missing inputs produce null cells and inconsistent sources produce negative ones; both are preserved
so that they are visible in the result.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from fleetmix.functions.counts import (
    strict_row_sum,
    null_to_nan,
    finite_or_null,
    row_sum,
    round_half_even,
)
from fleetmix.functions.sql import (
    if_else_nullable,
    with_columns,
    aliased_exprs,
    literal,
    window_clause,
)
from fleetmix.operators.allocation import allocate_capped, pro_rata, residual
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize_with_metrics
from fleetmix.operators.reshape import pivot_sums, unstack
from fleetmix.plans.lines import (
    filter_fuel_for_estimate,
    filter_types_for_estimate,
    union_sources,
)
from fleetmix.vocabulary import (
    FUEL_COLUMNS,
    HEAVY_TYPES,
    LIGHT_TYPES,
    TYPE_FUEL_PAIRS,
    STATE_YEAR_KEY,
    TYPE_COLUMNS,
    slug,
)

LIGHT_TYPE_COLUMNS = tuple(map(slug, LIGHT_TYPES))
HEAVY_TYPE_COLUMNS = tuple(map(slug, HEAVY_TYPES))
FLEX_TYPE_COLUMNS = ("automovel", "utilitario")
LIGHT_TRUCK_COLUMNS = ("caminhonete", "camioneta")
SINGLE_FUEL_PAIRS = tuple(
    pair for pair in TYPE_FUEL_PAIRS if pair.tipo not in LIGHT_TYPES
)
HAS_NULL_TYPE_TOTAL = " OR ".join(
    f"(has_{column} AND {column} IS NULL)" for column in TYPE_COLUMNS
)


def pivot_totals(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot long-format records into one total column per fuel class and vehicle type.

    A total is null if it has no records and NaN if any of its counts is blank. This encoding lets
    totals be rolled up to larger areas without losing the distinction.
    """
    return pivot_sums(
        records, keys, "label", null_to_nan("vehicles"), FUEL_COLUMNS | TYPE_COLUMNS
    )


def aggregate_sources(
    fuel: DataFrame, types: DataFrame, keys: Sequence[str] = STATE_YEAR_KEY
) -> DataFrame:
    """Filter both sources to the records used by the estimate and apply `pivot_totals`."""
    return pivot_totals(
        union_sources(
            filter_fuel_for_estimate(fuel), filter_types_for_estimate(types), keys
        ),
        keys,
    )


def to_wide_totals(pivoted: DataFrame) -> DataFrame:
    """Convert NaN totals to null, adding `has_<type>` to distinguish them from absent types."""
    presence_flags = {
        f"has_{column}": f"{column} IS NOT NULL" for column in TYPE_COLUMNS
    }
    totals = {column: finite_or_null(column) for column in FUEL_COLUMNS | TYPE_COLUMNS}
    return with_columns(pivoted, **presence_flags, **totals)


def build_state_totals(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Aggregate raw records into wide totals with one row per state and year."""
    return to_wide_totals(aggregate_sources(fuel, types))


def add_correction_factor(
    sheet: DataFrame, partition_by: Sequence[str] = ("ano",)
) -> DataFrame:
    """Add `fuel_fleet`, `type_fleet` and their ratio `factor`, computed per window partition.

    Null fuel totals are ignored, but a null total for a reported type makes the factor null. The
    input must be at state level, so that a partition has at most one row per state.
    """
    has_null_total = f"bool_or({HAS_NULL_TYPE_TOTAL}) {window_clause(partition_by)}"
    totals = with_columns(
        sheet,
        fuel_fleet=f"sum({row_sum(FUEL_COLUMNS)}) {window_clause(partition_by)}",
        type_fleet=f"IF({has_null_total}, NULL, sum({row_sum(TYPE_COLUMNS)}) {window_clause(partition_by)})",
    )
    return with_columns(totals, factor="try_divide(fuel_fleet, type_fleet)")


def scale_type_totals(sheet: DataFrame) -> DataFrame:
    """Multiply the type totals by `factor` and round to whole vehicles."""
    return with_columns(
        sheet,
        **{column: round_half_even(f"{column} * factor") for column in TYPE_COLUMNS},
    )


def build_corrected_totals(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Build state totals with each year's type counts scaled to match its national fuel total."""
    return scale_type_totals(add_correction_factor(build_state_totals(fuel, types)))


def deduct_electric(sheet: DataFrame) -> DataFrame:
    """Split each light type into `<type>_eletrico`, pro rata, and `<type>_combustion`."""
    columns = {"light_fleet": _sum_reported_types(LIGHT_TYPE_COLUMNS)}
    for column in LIGHT_TYPE_COLUMNS:
        remaining = round_half_even(
            f"{column} - {pro_rata('eletrico', column, 'light_fleet')}"
        )
        columns[f"{column}_combustion"] = f"coalesce({remaining}, {column})"
        columns[f"{column}_eletrico"] = f"{column} - {column}_combustion"
    return with_columns(sheet, **columns)


def fuel_utility_vehicles(sheet: DataFrame) -> DataFrame:
    """Allocate utility vehicles to flex (pro rata, capped at their count), the rest to gasoline."""
    flex = allocate_capped("utility_claim", "utilitario_combustion")
    return with_columns(
        sheet,
        utility_claim=_flex_allocation_expr("utilitario"),
        utilitario_flex=flex.amount,
        utility_flex_capped=flex.was_cut,
        utilitario_gasolina="utilitario_combustion - utilitario_flex",
    )


def fuel_cars(sheet: DataFrame) -> DataFrame:
    """Allocate all ethanol and natural gas to cars, then their capped flex share, then gasoline."""
    flex = allocate_capped("car_claim", "automovel_combustion", ahead=["alcool", "gnv"])
    return with_columns(
        sheet,
        automovel_alcool="alcool",
        automovel_gnv="gnv",
        car_claim=_flex_allocation_expr("automovel"),
        automovel_flex=flex.amount,
        car_flex_capped=f"IF(automovel_flex IS NULL, NULL, {flex.was_cut})",
        cars_left=residual("automovel_combustion", ["alcool", "automovel_flex", "gnv"]),
        automovel_gasolina=if_else_nullable("cars_left < 0", "0D", "cars_left"),
    )


def fuel_light_trucks(sheet: DataFrame) -> DataFrame:
    """Allocate diesel net of heavy vehicles to pickups and vans, pro rata; the rest use gasoline."""
    columns = {
        "residual_diesel": residual("diesel", HEAVY_TYPE_COLUMNS),
        "light_trucks": _sum_reported_types(LIGHT_TRUCK_COLUMNS, "_combustion"),
    }
    for column in LIGHT_TRUCK_COLUMNS:
        combustion = f"{column}_combustion"
        columns[f"{column}_diesel"] = round_half_even(
            pro_rata("residual_diesel", combustion, "light_trucks")
        )
        columns[f"{column}_gasolina"] = f"{combustion} - {column}_diesel"
    return with_columns(sheet, **columns)


def fuel_single_fuel_types(sheet: DataFrame) -> DataFrame:
    """Assign all trucks and buses to diesel, and all two-wheelers to gasoline."""
    return with_columns(
        sheet, **{pair.cell: pair.type_column for pair in SINGLE_FUEL_PAIRS}
    )


def allocate_fuels(sheet: DataFrame) -> DataFrame:
    """Add the twenty `<type>_<fuel>` columns. The type totals must already be scaled."""
    return (
        sheet.transform(deduct_electric)
        .transform(fuel_utility_vehicles)
        .transform(fuel_cars)
        .transform(fuel_light_trucks)
        .transform(fuel_single_fuel_types)
    )


def allocate_and_unpivot(
    sheet: DataFrame, id_columns: Sequence[str] = STATE_YEAR_KEY
) -> DataFrame:
    """Allocate fuels to scaled totals and unpivot to twenty rows per area that reports cars."""
    row_exprs = (
        {
            "tipo": literal(p.type_column),
            "combustivel": literal(p.fuel_column),
            "qtde": p.cell,
        }
        for p in TYPE_FUEL_PAIRS
    )
    return unstack(allocate_fuels(sheet.filter("has_automovel")), id_columns, row_exprs)


def estimate_fleet(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Estimate vehicles (`qtde`) per `ano`, `uf`, `tipo` and `combustivel` from both sources."""
    return allocate_and_unpivot(build_corrected_totals(fuel, types))


def estimate_with_factors(
    fuel: DataFrame, types: DataFrame, factors: DataFrame
) -> DataFrame:
    """Estimate the fleet with `factor` looked up in a table of `ano` and `fator_correcao_frota`.

    Years are joined as exact strings, null-safely. A year that is missing or has a blank factor
    gets null cells, except for ethanol and natural gas. A duplicate year raises ValueError.
    """
    by_year = factors.groupBy(*aliased_exprs(ano="string(ano)")).agg(
        *aliased_exprs(
            factor=f"max({finite_or_null('double(fator_correcao_frota)')})",
            rows="count(*)",
        )
    )
    factor_lookup = materialize_with_metrics(
        by_year, repeated="min(IF(rows > 1, coalesce(ano, 'null'), NULL))"
    )
    if factor_lookup.metrics["repeated"] is not None:
        raise ValueError(
            f"The factors list the year {factor_lookup.metrics['repeated']} more than once"
        )
    wide_totals = lookup_join(
        build_state_totals(fuel, types), factor_lookup.select("ano", "factor"), ["ano"]
    )
    estimate = allocate_and_unpivot(
        scale_type_totals(wide_totals), [*STATE_YEAR_KEY, "factor"]
    )
    return estimate.select(*STATE_YEAR_KEY, "tipo", "combustivel", "factor", "qtde")


def _sum_reported_types(columns: Iterable[str], suffix: str = "") -> str:
    """Return SQL summing the types that an area reports; null if any of their counts is null."""
    return strict_row_sum(
        f"IF(has_{column}, {column}{suffix}, 0D)" for column in columns
    )


def _flex_allocation_expr(column: str) -> str:
    return pro_rata(
        "flex",
        f"{column}_combustion",
        _sum_reported_types(FLEX_TYPE_COLUMNS, "_combustion"),
    )
