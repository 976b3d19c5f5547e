"""Lag and lead window expressions for tables with one row per municipality and year.

Valid years have four digits, so a window partition holds at most 10,000 rows regardless of the
municipality's size.
"""

from fleetmix.functions.sql import window_clause
from fleetmix.vocabulary import MUNICIPALITY_KEY

YEAR_WINDOW = window_clause(MUNICIPALITY_KEY, ["ano"])


def lag_year(value: str) -> str:
    """Return the value for the previous calendar year, or null if that year has no row."""
    return f"IF(lag(int(ano)) {YEAR_WINDOW} = int(ano) - 1, lag({value}) {YEAR_WINDOW}, NULL)"


def lead_year(value: str) -> str:
    """Return the value for the next calendar year, or null if that year has no row."""
    return f"IF(lead(int(ano)) {YEAR_WINDOW} = int(ano) + 1, lead({value}) {YEAR_WINDOW}, NULL)"
