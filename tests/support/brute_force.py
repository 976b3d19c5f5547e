"""Brute-force reference implementations of the library's distributed computations."""

from collections.abc import Hashable, Iterable

import pandas as pd

from fleetmix.vocabulary import FUEL_CLASSES, SUPPORTED_TYPES, MUNICIPALITY_YEAR_KEY
from tests.support.compare import run_reference_query_as_pandas


def compute_class_totals(data_dir: str) -> pd.DataFrame:
    """Pivot valid fuel counts to one row per municipality and year and one column per class."""
    totals = run_reference_query_as_pandas("municipal_class_totals", data_dir)
    pivoted = totals.pivot(
        index=list(MUNICIPALITY_YEAR_KEY), columns="combustivel", values="quantidade"
    )
    return pivoted.reindex(columns=list(FUEL_CLASSES))


def compute_type_totals(data_dir: str) -> pd.DataFrame:
    """Pivot valid type counts to one row per municipality and year and one column per type."""
    totals = run_reference_query_as_pandas("municipal_type_totals", data_dir)
    pivoted = totals.pivot(
        index=list(MUNICIPALITY_YEAR_KEY), columns="tipo", values="qtde"
    )
    return pivoted.reindex(columns=list(SUPPORTED_TYPES))


def normalize_rows(counts: pd.DataFrame) -> pd.DataFrame:
    """Divide each count by its row total, keeping only rows with a positive total."""
    positive_rows = counts[counts.sum(axis=1) > 0].fillna(0)
    return positive_rows.div(positive_rows.sum(axis=1), axis=0)


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components
