"""Mix data sources to target weights using Poisson resampling in pure Spark SQL."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, aliased_exprs, literal
from fleetmix.llm.batches import columns_except, pack_struct, unpack_struct
from fleetmix.llm.training import uniform
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize_with_metrics

# Beyond this many standard deviations from the mean, tail probabilities are below double precision.
_POISSON_RANGE_STDDEVS = 9
_COPIES_PER_RUN = 4096


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: str = "octet_length(text)",
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each `source` to its target share and shuffle the documents.

    Shares are measured by the SQL expression `size`, and the output is `epochs` times the size of
    the input; both hold in expectation. `weights` gives relative shares, and unlisted sources are
    dropped. By default, a source's share is proportional to its size raised to `exponent`.

    Each document's copy count is drawn from a Poisson distribution with its source's sampling rate.
    The draw depends only on `seed` and `doc_id`, so reruns are deterministic. The output has the
    input columns plus a zero-based `copy` index, and is sorted by the added `shuffle_key`.

    A null source is treated as a separate source. Null sizes count as 0, and sources of size 0 are
    dropped. Duplicate rows each get the same copies. Rows without an id are sampled by text hash.
    """
    passthrough_cols = columns_except(docs.columns, ["copy", "shuffle_key"])
    identity_expr = "coalesce(bigint(doc_id), xxhash64(text))"
    packed_df = docs.select(
        pack_struct(passthrough_cols).alias("others"),
        "source",
        *aliased_exprs(identity=identity_expr),
    )
    rates_df = compute_sampling_rates(docs, weights, exponent, epochs, size).filter(
        "rate > 0"
    )
    joined_df = lookup_join(
        packed_df,
        _with_poisson_range(rates_df.select("source", "rate")),
        ["source"],
        "inner",
    )
    copy_counts_df = with_columns(
        joined_df,
        draw=uniform(f"{seed}L", "identity"),
        copies=_poisson_quantile("draw"),
    )

    # Explode in two stages to avoid building one huge array for a high copy count.
    run_start_expr = f"explode(sequence(0L, copies - 1, {_COPIES_PER_RUN}L))"
    copy_index_expr = (
        f"explode(sequence(run, least(run + {_COPIES_PER_RUN}, copies) - 1))"
    )
    replicated_df = with_columns(
        with_columns(copy_counts_df.filter("copies > 0"), run=run_start_expr),
        copy=copy_index_expr,
    )
    keyed_df = with_columns(
        replicated_df, shuffle_key=f"xxhash64({seed}L, identity, copy)"
    )
    return keyed_df.select(
        *unpack_struct("others", passthrough_cols), "copy", "shuffle_key"
    ).orderBy("shuffle_key")


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: str = "octet_length(text)",
) -> DataFrame:
    """Return the `size`, target `share` and required sampling `rate` for each `source`."""
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative")
    weight_expr = (
        f"pow(size, {exponent}D)" if weights is None else _source_weight(weights)
    )
    sizes_df = (
        docs.groupBy("source")
        .agg(*aliased_exprs(size=f"sum({size})"))
        .filter("size > 0")
    )
    source_stats = materialize_with_metrics(
        with_columns(sizes_df, weight=weight_expr),
        size="sum(size)",
        weight="sum(weight)",
    )
    total_size, total_weight = (
        source_stats.metrics[name] or 1 for name in ("size", "weight")
    )
    shares_df = with_columns(
        source_stats.frame, share=f"weight / {total_weight}D"
    ).drop("weight")
    return with_columns(shares_df, rate=f"share * {epochs * total_size}D / size")


def _source_weight(weights: Mapping[str | None, float]) -> str:
    map_entries = [
        f"{literal(name)}, {weight}D"
        for name, weight in weights.items()
        if name is not None
    ]
    lookup_expr = (
        f"coalesce(try_element_at(map({', '.join(map_entries)}), source), 0D)"
        if map_entries
        else "0D"
    )
    return f"IF(source IS NULL, {weights.get(None, 0)}D, {lookup_expr})"


def _with_poisson_range(rates_df: DataFrame) -> DataFrame:
    """Add the copy count bounds (`fewest`, `most`) and the probability `mass` of that range.

    Probabilities are relative to that of the lower bound, since exp(-rate) underflows at high rates.
    """
    margin_expr = f"{_POISSON_RANGE_STDDEVS} * sqrt(rate)"
    bounds_df = with_columns(
        rates_df,
        fewest=f"greatest(floor(rate - {margin_expr}), 0L)",
        most=f"ceil(rate + {margin_expr}) + {_POISSON_RANGE_STDDEVS}",
    )
    return with_columns(bounds_df, mass=f"{_accumulate_poisson_mass('0D')}.mass")


def _poisson_quantile(probability: str) -> str:
    """Build SQL for the smallest count whose cumulative probability exceeds `probability`."""
    return f"least(fewest + {_accumulate_poisson_mass(f'{probability} * mass')}.passed, most)"


def _accumulate_poisson_mass(limit: str) -> str:
    """Build a SQL aggregate that sums the Poisson `mass` over the range of counts.

    Its `passed` field is the number of counts whose cumulative mass does not exceed `limit`.
    """
    return f"""aggregate(
        sequence(fewest, most),
        named_struct('term', 1D, 'mass', 0D, 'passed', 0L),
        (so_far, k) -> named_struct(
            'term', so_far.term * rate / (k + 1),
            'mass', so_far.mass + so_far.term,
            'passed', so_far.passed + IF(so_far.mass + so_far.term <= {limit}, 1, 0)))"""
