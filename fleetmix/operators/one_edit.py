"""Find strings at Levenshtein distance 1 without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, aliased_exprs, listed
from fleetmix.operators.partitioning import repartition_by_keys

_BLOCK_SIZE = 64


def one_edit_groups(
    df: DataFrame, keys: Sequence[str], text_col: str, member_expr: str
) -> DataFrame:
    """Return `members` arrays of rows with equal `keys` whose strings are pairwise one edit apart.

    Every such pair appears in some array. Strings must be distinct per key, and ASCII without `*`.

    Each string is expanded into all wildcard patterns that insert `*` or substitute it for one
    character. Two strings are one edit apart if and only if they share a pattern. A pattern matches
    at most one string per character of the alphabet, so groups stay small, and only its 128-bit
    digest is shuffled. Full prefix and suffix blocks are pre-hashed to avoid copying long strings.
    """
    df = repartition_by_keys(with_columns(df, _lot=f"hash({text_col})"), "_lot")
    block_offsets = f"sequence(0, length(_bytes), {_BLOCK_SIZE})"
    block_hashes_df = with_columns(
        df,
        _bytes=f"binary({text_col})",
        _heads=f"transform({block_offsets}, size -> xxhash64(substr(_bytes, 1, size)))",
        _tails=f"transform({block_offsets}, size -> xxhash64(substr(_bytes, -size, size)))",
    )
    variants_df = with_columns(
        block_hashes_df, _variant="explode(sequence(0, 2 * length(_bytes)))"
    )
    patterns_df = with_columns(
        variants_df,
        _before="int(_variant DIV 2)",
        _after="length(_bytes) - _before - _variant % 2",
    )
    pattern_exprs = [
        "_before",
        f"_heads[_before DIV {_BLOCK_SIZE}]",
        f"substr(_bytes, _before - _before % {_BLOCK_SIZE} + 1, _before % {_BLOCK_SIZE})",
        f"substr(_bytes, -_after, _after % {_BLOCK_SIZE})",
        f"_tails[_after DIV {_BLOCK_SIZE}]",
    ]
    hash_args = listed([*keys, *pattern_exprs])
    return (
        patterns_df.groupBy(
            *aliased_exprs(
                high=f"xxhash64(0, {hash_args})", low=f"xxhash64(1, {hash_args})"
            )
        )
        .agg(*aliased_exprs(members=f"collect_list({member_expr})"))
        .filter("size(members) > 1")
        .select("members")
    )
