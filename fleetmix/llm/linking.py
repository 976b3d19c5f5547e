"""Find connected components under a pairwise predicate within groups of any size.

Each member row has a `group`, an `id`, the `payload` to compare, and the payload's `weight` in
bytes. Groups are split into blocks of bounded weight, and each comparison covers at most two
blocks. It emits only the links needed to connect its matches, rather than every matching pair.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.llm.batches import arrow_schema, to_record_batch
from fleetmix.operators.components import connected_components
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import Measured, materialize_with_metrics
from fleetmix.operators.partitioning import repartition_by_keys

LINK_SCHEMA = "node bigint, root bigint"
BLOCK_ROWS = 1024
BLOCK_BYTES = 2**22
LINKS_PER_TASK = 2**18

# About one in this many rows of a block is a pivot, replicated to every block of its group.
_ROWS_PER_PIVOT = 64

# Takes two payload arrays and returns a boolean matrix of the pairs that match.
PairPredicate = Callable[[pa.Array, pa.Array], np.ndarray]


def find_components_within_groups(
    members_df: DataFrame, predicate: PairPredicate
) -> Measured:
    """Map each linked `node` to its `root`, the smallest id in its component. Roots have no row.

    Pairs within each block are compared first. A few pivots replicated to every block connect a large
    group of similar members in this single linear pass; `extend_components` finds the remaining links.
    """
    totals_df = members_df.groupBy("group").agg(
        *aliased_exprs(size="count(*)", weight=f"sum({_effective_row_weight()})")
    )
    group_stats = materialize_with_metrics(
        with_columns(totals_df, blocks=_block_count("weight")).drop("weight"),
        most="max(blocks)",
    )
    sized_df = lookup_join(members_df, group_stats, ["group"], "inner")
    is_pivot = f"pmod(xxhash64(id, 'pivot'), blocks * {_ROWS_PER_PIVOT}) = 0"
    block_indices_expr = f"explode(IF({is_pivot}, sequence(0, blocks - 1), array({_block_index('blocks')})))"
    assignments_df = with_columns(
        with_columns(sized_df, across=block_indices_expr),
        down="across",
        root="id",
        asks="true",
        answers="true",
    )
    components = links_to_components(
        materialize_with_metrics(_compare_tiles(assignments_df, predicate))
    )
    if (group_stats.metrics["most"] or 0) <= 1:
        return components
    return extend_components(components, sized_df.filter("blocks > 1"), predicate)


def extend_components(
    components: Measured, members_df: DataFrame, predicate: PairPredicate
) -> Measured:
    """Extend `components` with any within-group links they do not already cover.

    Pairs in the same component cannot change the result, so only members outside their group's
    largest component are compared, block by block, against the whole group.
    """
    joined_df = lookup_join(members_df, components.select("node AS id", "root"), ["id"])
    rooted_df = joined_df.select(
        "group", "id", "payload", "weight", *aliased_exprs(root="coalesce(root, id)")
    )
    component_weights_df = rooted_df.groupBy("group", "root").agg(
        *aliased_exprs(weight=f"sum({_effective_row_weight()})")
    )
    totals_df = component_weights_df.groupBy("group").agg(
        *aliased_exprs(
            largest="max(struct(weight, root)).root",
            blocks=_block_count("sum(weight)"),
            outside_blocks=_block_count("sum(weight) - max(weight)"),
        )
    )
    disconnected_groups = materialize_with_metrics(
        totals_df.filter("outside_blocks > 0")
    )
    if not disconnected_groups.rows:
        return components

    candidates_df = lookup_join(rooted_df, disconnected_groups, ["group"], "inner")
    left_df = with_columns(
        candidates_df.filter("root != largest"), asks="true", answers="false"
    )
    left_df = with_columns(
        left_df,
        across=_block_index("outside_blocks"),
        down=_explode_block_indices("blocks"),
    )
    right_df = with_columns(candidates_df, asks="false", answers="true")
    right_df = with_columns(
        right_df,
        across=_explode_block_indices("outside_blocks"),
        down=_block_index("blocks"),
    )
    links = materialize_with_metrics(
        _compare_tiles(left_df.unionByName(right_df), predicate)
    )
    return links_to_components(components, links) if links.rows else components


def links_to_components(*link_tables: Measured) -> Measured:
    """Compute the connected components of the link tables as (`node`, `root`) rows.

    Each task first contracts a bounded partition of the links into star graphs, which leaves little
    work for the distributed iterations.
    """
    schema = arrow_schema(LINK_SCHEMA)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
        ids = np.hstack([np.zeros((2, 0), np.int64), *endpoints]).ravel()
        yield to_record_batch(
            spanning_links(ids, *np.split(np.arange(len(ids)), 2)), schema
        )

    links_df = reduce(DataFrame.unionByName, (table.frame for table in link_tables))
    num_partitions = sum(table.rows for table in link_tables) // LINKS_PER_TASK + 1
    contracted_df = links_df.repartition(num_partitions).mapInArrow(
        contract_partition, LINK_SCHEMA
    )
    return materialize_with_metrics(
        contracted_df
        if num_partitions == 1
        else connected_components(contracted_df, "node", "root")
    )


def spanning_links(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> list[np.ndarray]:
    """Return the non-root ids and their roots, where a root is the smallest id in a component.

    `src` and `dst` give the endpoints of each link as indices into `ids`.
    """
    nodes, node_indices = np.unique(ids, return_inverse=True)
    roots = np.arange(len(nodes))
    src = node_indices[src]
    dst = node_indices[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]


def _compare_tiles(assignments_df: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Compare left (`asks`) with right (`answers`) rows in each (`group`, `across`, `down`) tile."""
    schema = arrow_schema(LINK_SCHEMA)
    tile_keys = ["group", "across", "down"]

    def compare_tile(tile: pa.Table) -> pa.Table:
        payload = tile["payload"].combine_chunks()
        left_indices, right_indices = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("asks", "answers")
        )
        left_matches, right_matches = np.nonzero(
            predicate(payload.take(left_indices), payload.take(right_indices))
        )
        links = spanning_links(
            tile["root"].to_numpy(),
            left_indices[left_matches],
            right_indices[right_matches],
        )
        return pa.table(to_record_batch(links, schema))

    tiles_df = repartition_by_keys(
        assignments_df.select(*tile_keys, "root", "payload", "asks", "answers"),
        *tile_keys,
    )
    return tiles_df.groupBy(*tile_keys).applyInArrow(compare_tile, LINK_SCHEMA)


def _effective_row_weight() -> str:
    return f"greatest(weight, {BLOCK_BYTES // BLOCK_ROWS}L)"


def _block_count(weight_expr: str) -> str:
    return f"int(ceil(({weight_expr}) / {BLOCK_BYTES}))"


def _block_index(num_blocks_expr: str) -> str:
    return f"int(pmod(xxhash64(id), {num_blocks_expr}))"


def _explode_block_indices(num_blocks_expr: str) -> str:
    return f"explode(sequence(0, {num_blocks_expr} - 1))"
