"""Connected components, using the alternating algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame

from fleetmix.functions.sql import aliased_exprs
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import discard, retain_materialized, materialize
from fleetmix.sources.paths import scratch_scope


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted.

    Edges are rewired until every component is a star. The number of iterations is logarithmic in
    the length of the longest chain, and no component or adjacency list is ever collected.
    """
    links = _distinct_links(
        edges, f"greatest({src_col}, {dst_col})", f"least({src_col}, {dst_col})"
    )
    while not _is_star_forest(links):
        with scratch_scope():
            next_links = retain_materialized(
                _shortcut_links(_link_to_min_target(links))
            )
        discard(links)
        links = next_links
    return links.withColumnRenamed("target", "root")


def _distinct_links(df: DataFrame, node_expr: str, target_expr: str) -> DataFrame:
    links = df.select(*aliased_exprs(node=node_expr, target=target_expr))
    return materialize(links.filter("node != target").distinct())


def _min_target_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(*aliased_exprs(smallest="min(target)"))


def _link_to_min_target(links: DataFrame) -> DataFrame:
    """Link each node and all of its targets to its smallest target (the small-star step)."""
    joined = lookup_join(links, _min_target_per_node(links), ["node"])
    return _distinct_links(joined, "IF(target = smallest, node, target)", "smallest")


def _shortcut_links(links: DataFrame) -> DataFrame:
    """Redirect each link to its target's smallest target, if any (pointer jumping)."""
    next_hops = _min_target_per_node(links).withColumnRenamed("node", "target")
    return _distinct_links(
        lookup_join(links, next_hops, ["target"]), "node", "coalesce(smallest, target)"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing link appears in exactly one link."""
    endpoints = links.selectExpr("stack(2, node, true, target, false) AS (id, leaves)")
    nodes = endpoints.groupBy("id").agg(
        *aliased_exprs(unsettled="bool_or(leaves) AND count(*) > 1")
    )
    return nodes.filter("unsettled").isEmpty()
