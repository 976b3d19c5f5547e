"""Arithmetic on vehicle counts. A count is missing if it is null, NaN or infinite."""

from collections.abc import Collection, Iterable

from fleetmix.functions.sql import listed, literal

INFINITY = "double('Infinity')"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_missing(count: str) -> str:
    """Check whether the count is missing. The result is never null."""
    return f"(NOT coalesce(abs({count}) < {INFINITY}, false))"


def finite_or_null(count: str) -> str:
    """Return the count if it is finite, otherwise null."""
    return f"IF(abs({count}) < {INFINITY}, {count}, NULL)"


def null_to_nan(count: str) -> str:
    """Replace null with NaN so that missing values propagate through a sum, which skips nulls."""
    return f"coalesce({count}, double('NaN'))"


def strict_sum(count: str) -> str:
    """Aggregate: return the sum, or null if any count is missing."""
    return finite_or_null(f"sum({null_to_nan(count)})")


def sum_or_zero(count: str) -> str:
    """Aggregate: return the sum of the non-missing counts, or 0 if there are none."""
    return or_zero(f"sum({finite_or_null(count)})")


def quantized_median(value: str) -> str:
    """Aggregate: return the median of a log or share, at three decimals and clamped to [-30, 30].

    Quantizing bounds the aggregate's memory, as a sketch would. Unlike a sketch, the result does
    not depend on row order or partitioning.
    """
    clamped = (
        f"CASE WHEN {value} > 30 THEN 30 WHEN {value} < -30 THEN -30 ELSE {value} END"
    )
    return f"(median(int(rint(({clamped}) * 1000))) / 1000)"


def or_zero(count: str) -> str:
    """Return the count, or 0 if it is null."""
    return f"coalesce({count}, 0D)"


def strict_row_sum(counts: Iterable[str]) -> str:
    """Sum counts within a row. Returns null if any is null, and 0 if `counts` is empty."""
    return f"({' + '.join(counts) or '0D'})"


def row_sum(counts: Collection[str]) -> str:
    """Sum the non-null counts within a row. Returns null if all are null."""
    return f"IF(coalesce({listed(counts)}) IS NULL, NULL, {strict_row_sum(map(or_zero, counts))})"


def row_median(values: Iterable[str]) -> str:
    """Return the median of the non-null values within a row, or null if all are null."""
    sorted_values = f"sort_array(array_compact(array({listed(values)})))"
    median_expr = "(get(v, int((size(v) - 1) / 2)) + get(v, int(size(v) / 2))) / 2"
    return f"transform(array({sorted_values}), v -> {median_expr})[0]"


def round_half_even(count: str) -> str:
    """Round to the nearest integer, with ties to even. Adding zero normalises -0.0 to 0.0."""
    return f"(rint({count}) + 0D)"


def parse_number(text: str) -> str:
    """Parse decimal text as a count, or null if invalid. A plain cast would also accept `12f`."""
    return finite_or_null(
        f"IF({text} RLIKE {literal(DECIMAL_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"
    )


def format_plain_decimal(count: str) -> str:
    """Format a count as the shortest round-trip decimal with no exponent, or null if missing."""
    default_string = f"CAST({count} AS STRING)"
    return f"""CASE
        WHEN {is_missing(count)} THEN NULL
        WHEN {count} = rint({count}) AND abs({count}) < 9e15 THEN CAST(bigint({count}) AS STRING)
        WHEN length({default_string}) < 16 AND NOT contains({default_string}, 'E') THEN {default_string}
        ELSE concat(IF({count} < 0, '-', ''), {_scientific_to_plain(_format_shortest_scientific(f"abs({count})"))})
    END"""


def _format_shortest_scientific(value: str) -> str:
    """Format a positive value in scientific notation, using the fewest digits that round-trip."""
    candidates = (
        f"transform(sequence(0, 16), n -> format_string(concat('%.', n, 'e'), {value}))"
    )
    return f"filter({candidates}, form -> double(form) = {value})[0]"


def _scientific_to_plain(scientific: str) -> str:
    parts = f"""transform(array({scientific}), form -> named_struct(
        'digits', replace(substring_index(form, 'e', 1), '.'),
        'point', int(substring_index(form, 'e', -1)) + 1))"""
    return f"""transform({parts}, n -> CASE
        WHEN n.point <= 0 THEN concat('0.', repeat('0', -n.point), n.digits)
        WHEN n.point >= length(n.digits) THEN rpad(n.digits, n.point, '0')
        ELSE concat(left(n.digits, n.point), '.', substr(n.digits, n.point + 1))
    END)[0]"""
