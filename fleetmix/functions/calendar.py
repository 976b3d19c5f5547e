"""Helpers for registry year strings, and for UTC dates independent of the session time zone."""

from fleetmix.functions.sql import literal

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE
YEAR_PATTERN = literal("[0-9]{4}")


def is_year(text: str) -> str:
    """Check that the text is exactly four digits. The cast avoids the slower regex in most cases."""
    digit_check = f"try_cast({text} AS INT) >= 1000 OR {text} RLIKE {YEAR_PATTERN}"
    return f"coalesce(octet_length({text}) = 4 AND ({digit_check}), false)"


def extract_year(text: str) -> str:
    """Extract the first four consecutive digits from the text, or null if there is no match."""
    return f"regexp_substr({text}, {YEAR_PATTERN})"


def format_year(year: str) -> str:
    """Format a numeric year as a string, zero-padded to at least four digits."""
    return f"IF({year} < 1000, lpad(string({year}), 4, '0'), string({year}))"


def epoch_period_index(timestamp: str, period_micros: int) -> str:
    """Return the number of `period_micros` periods from the epoch to the timestamp, floored."""
    epoch_micros = f"unix_micros({timestamp})"
    return f"(({epoch_micros} - pmod({epoch_micros}, {period_micros}L)) DIV {period_micros}L)"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int({epoch_period_index(timestamp, MICROS_PER_DAY)}))"


def to_utc_month(timestamp: str) -> str:
    """Convert a timestamp to its UTC month, as an integer such as 202501."""
    return f"(year({to_utc_date(timestamp)}) * 100 + month({to_utc_date(timestamp)}))"


def format_month(month: str) -> str:
    """Format an integer from `to_utc_month` as `yyyy-MM`."""
    return f"format_string('%04d-%02d', {month} DIV 100, {month} % 100)"
