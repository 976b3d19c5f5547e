"""Deterministic sampling of training data for classifiers."""

from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, window_clause
from fleetmix.operators.joins import lookup_join

HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"

_OVERSAMPLING_FACTOR = 1.25


def uniform(*exprs: str) -> str:
    """Return a SQL expression that hashes `exprs` to a deterministic uniform value in [0, 1)."""
    return f"shiftrightunsigned(xxhash64({', '.join(exprs)}), 11) / {2**53}D"


def sample_per_label(
    df: DataFrame, label_col: str, item_col: str, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` distinct `item_col` values per non-null label, ranked in `place`.

    The sample depends only on the values. Each label is downsampled to roughly `sample_size` rows
    before ranking.
    """
    labelled = df.select(label_col, item_col).filter(f"{label_col} IS NOT NULL")
    with_counts = lookup_join(
        labelled, labelled.groupBy(label_col).count(), [label_col], "inner"
    )
    downsampled = with_counts.filter(
        f"{uniform(item_col)} * count < {sample_size * _OVERSAMPLING_FACTOR}D"
    ).drop("count")
    ranked = with_columns(
        downsampled.distinct(),
        place=f"row_number() {window_clause([label_col], [uniform(item_col)])}",
    )
    return ranked.filter(f"place <= {sample_size}")
