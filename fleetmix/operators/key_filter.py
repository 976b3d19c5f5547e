"""Bloom filter that identifies rows with no possible join match, without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetmix.functions.sql import with_columns, aliased_exprs, listed
from fleetmix.operators.lineage import Measured, materialize

MOST_WORDS = 2**21

_KEYS_PER_WORD = 8
# The low 24 bits of a key's hash select four bits of a 64-bit word; the rest select the word.
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in range(0, 24, 6)
)


def split_by_bloom_filter(
    df: DataFrame, lookup: Measured, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `lookup` and rows whose key definitely is not.

    Keys must have the same types on both sides. The broadcast Bloom filter is capped at
    `MOST_WORDS` words. A saturated filter gives more false positives, but no false negatives.
    """
    num_words = min(lookup.rows // _KEYS_PER_WORD + 1, MOST_WORDS)

    def add_bloom_columns(input_df: DataFrame) -> DataFrame:
        hashed_df = with_columns(input_df, _hash=f"xxhash64({listed(keys)})")
        return with_columns(
            hashed_df,
            _word=f"pmod(shiftright(_hash, 24), {num_words})",
            _mask=_BLOOM_MASK_EXPR,
        )

    bloom_df = materialize(
        add_bloom_columns(lookup.frame)
        .groupBy("_word")
        .agg(*aliased_exprs(_bits="bit_or(_mask)"))
    )
    probed_df = add_bloom_columns(df).join(broadcast(bloom_df), "_word", "left")
    might_contain = "((coalesce(_bits, 0L) & _mask) <=> _mask)"
    candidates_df = probed_df.filter(might_contain)
    unmatched_df = probed_df.filter(f"NOT {might_contain}")
    return candidates_df.select(*df.columns), unmatched_df.select(*df.columns)
