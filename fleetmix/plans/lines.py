"""Filters for fuel and type records, and their totals per municipality and year.

The estimate uses every record with a known label and state, and a missing count makes its total
null. Municipal analyses use only *valid* records, which also have a four-digit year, a state, a
municipality and a count that is neither missing nor negative. String matching is always exact.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from fleetmix.functions.calendar import is_year
from fleetmix.functions.counts import INFINITY, or_zero, row_sum
from fleetmix.functions.sql import with_columns, literal, is_not_in, is_in, recode
from fleetmix.operators.reshape import pivot_sums
from fleetmix.vocabulary import (
    FUEL_CLASS_BY_LABEL,
    FUEL_CLASSES,
    FUEL_COLUMNS,
    SUPPORTED_TYPES,
    MUNICIPALITY_YEAR_KEY,
    PLACEHOLDER_STATES,
    TYPE_COLUMNS,
    Pair,
)

SOURCE_BY_TOTAL_COLUMN = {"fuel_total": "fuel", "type_total": "type"}
FUEL_CLASS = recode("combustivel", FUEL_CLASSES)
HAS_FUEL_CLASS = is_in("combustivel", FUEL_CLASS_BY_LABEL)
IS_KEPT_TYPE = is_in("tipo", SUPPORTED_TYPES)
IS_NOT_PLACEHOLDER_STATE = is_not_in("uf", PLACEHOLDER_STATES)
HAS_PLACE_AND_YEAR = f"uf IS NOT NULL AND municipio IS NOT NULL AND {is_year('ano')}"


def is_valid_count(column: str) -> str:
    """Return a predicate for finite, non-negative counts. Spark sorts NaN above infinity."""
    return f"{column} >= 0 AND {column} < {INFINITY}"


def drop_placeholder_states(df: DataFrame) -> DataFrame:
    """Drop records whose state is a placeholder. Records with a null state are kept."""
    return df.filter(IS_NOT_PLACEHOLDER_STATE)


def filter_fuel_for_estimate(fuel: DataFrame) -> DataFrame:
    """Return the fuel records used by the estimate, with `combustivel` mapped to its fuel class."""
    filtered = fuel.filter(f"ano IS NOT NULL AND uf IS NOT NULL AND {HAS_FUEL_CLASS}")
    return with_columns(drop_placeholder_states(filtered), combustivel=FUEL_CLASS)


def filter_types_for_estimate(types: DataFrame) -> DataFrame:
    """Return the type records used by the estimate. Unlike for fuel, year or state may be null."""
    return drop_placeholder_states(types.filter(IS_KEPT_TYPE))


def filter_valid_fuel(fuel: DataFrame) -> DataFrame:
    """Return the valid fuel records, with `combustivel` mapped to its fuel class."""
    return filter_fuel_for_estimate(fuel).filter(
        f"{is_valid_count('quantidade')} AND {HAS_PLACE_AND_YEAR}"
    )


def filter_valid_types(types: DataFrame) -> DataFrame:
    """Return the valid type records."""
    return filter_types_for_estimate(types).filter(
        f"{is_valid_count('qtde')} AND {HAS_PLACE_AND_YEAR}"
    )


def union_sources(fuel: DataFrame, types: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Union both sources as `tally`, the keys, `label` and `vehicles`, to aggregate without a join."""
    keys = list(keys)
    return fuel.selectExpr(
        "'fuel' AS tally", *keys, "combustivel AS label", "quantidade AS vehicles"
    ).union(types.selectExpr("'type'", *keys, "tipo", "qtde"))


def pivot_municipal_fuel(fuel: DataFrame) -> DataFrame:
    """Sum each fuel class (null if absent) and `fuel_total` per municipality and year."""
    wide = pivot_sums(
        filter_valid_fuel(fuel),
        MUNICIPALITY_YEAR_KEY,
        "combustivel",
        "quantidade",
        FUEL_COLUMNS,
    )
    return with_columns(wide, fuel_total=row_sum(FUEL_COLUMNS))


def pivot_municipal_types(types: DataFrame) -> DataFrame:
    """Sum each supported type (null if absent) and `type_total` per municipality and year."""
    wide = pivot_sums(
        filter_valid_types(types), MUNICIPALITY_YEAR_KEY, "tipo", "qtde", TYPE_COLUMNS
    )
    return with_columns(wide, type_total=row_sum(TYPE_COLUMNS))


def pivot_municipal_sources(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Combine the municipal fuel and type pivots. A source with no valid records is all null."""
    records = union_sources(
        filter_valid_fuel(fuel), filter_valid_types(types), MUNICIPALITY_YEAR_KEY
    )
    wide = pivot_sums(
        records, MUNICIPALITY_YEAR_KEY, "label", "vehicles", FUEL_COLUMNS | TYPE_COLUMNS
    )
    return with_columns(
        wide, fuel_total=row_sum(FUEL_COLUMNS), type_total=row_sum(TYPE_COLUMNS)
    )


def compute_municipal_fleet_sizes(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Compute only the `fuel_total` and `type_total` of `pivot_municipal_sources`."""
    records = union_sources(
        filter_valid_fuel(fuel), filter_valid_types(types), MUNICIPALITY_YEAR_KEY
    )
    return pivot_sums(
        records, MUNICIPALITY_YEAR_KEY, "tally", "vehicles", SOURCE_BY_TOTAL_COLUMN
    )


def presence(in_fuel: str, in_types: str) -> str:
    """Return SQL for an area's source coverage: `both`, `fuel_only`, `type_only` or null."""
    return f"""CASE WHEN {in_fuel} AND {in_types} THEN 'both'
        WHEN {in_fuel} THEN 'fuel_only' WHEN {in_types} THEN 'type_only' END"""


def shares(columns: Iterable[str], total: str) -> dict[str, str]:
    """Return SQL for each column's share of `total`. Null counts are 0; a zero total gives null."""
    return {column: f"try_divide({or_zero(column)}, {total})" for column in columns}


def get_pair_labels(pair: Pair) -> dict[str, str]:
    """Return a pair's `tipo` and `combustivel` as SQL literals, in the registry's spelling."""
    return {"tipo": literal(pair.tipo), "combustivel": literal(pair.combustivel)}
