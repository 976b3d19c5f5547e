"""Spelling correction for state names and labels."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, aliased_exprs, is_in, recode
from fleetmix.functions.text import (
    normalise_text,
    nearest_label,
    repair_encoding,
    strip_accents,
)
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize
from fleetmix.plans.quality.losses import MAX_EDIT_DISTANCE
from fleetmix.vocabulary import FUEL_CLASS_BY_LABEL, SUPPORTED_TYPES, PLACEHOLDER_STATES


def repair_state_names(state_counts: DataFrame) -> DataFrame:
    """Map each non-null `uf` to its `repaired_uf`, given row counts in the `lines` column.

    Encoding errors are fixed first. Names that then differ only in case, accents or whitespace map
    to the most frequent variant, with ties broken by sort order. Variants of a placeholder state
    map to that placeholder.
    """
    totals = (
        state_counts.filter("uf IS NOT NULL")
        .groupBy("uf")
        .agg(*aliased_exprs(lines="sum(lines)"))
    )
    decoded = with_columns(totals, decoded=repair_encoding("uf"))
    normalised = materialize(decoded.withColumn("folded", normalise_text("decoded")))
    variants = normalised.groupBy("folded", "decoded").agg(
        *aliased_exprs(lines="sum(lines)")
    )
    canonical_names = variants.groupBy("folded").agg(
        *aliased_exprs(usual="min(struct(-lines, decoded)).decoded")
    )
    placeholder_expr = recode(
        "folded", {s: [strip_accents(s).upper()] for s in PLACEHOLDER_STATES}
    )
    repaired_columns = aliased_exprs(repaired_uf=f"coalesce({placeholder_expr}, usual)")
    return lookup_join(normalised, canonical_names, ["folded"]).select(
        "uf", *repaired_columns
    )


def repair_label_expr(source_col: str, label_col: str) -> str:
    """Return SQL for the source's nearest known label within `MAX_EDIT_DISTANCE`, else the original."""
    return f"IF({source_col} = 'fuel', {_nearest_label_expr(label_col, FUEL_CLASS_BY_LABEL)}, {_nearest_label_expr(label_col, SUPPORTED_TYPES)})"


def _nearest_label_expr(label_col: str, known_labels: Collection[str]) -> str:
    close_matches = f"filter(array({nearest_label(label_col, known_labels)}), n -> n.distance <= {MAX_EDIT_DISTANCE})"
    return f"IF({is_in(label_col, known_labels)}, {label_col}, coalesce(get({close_matches}, 0).label, {label_col}))"
