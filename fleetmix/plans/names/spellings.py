"""Canonicalisation and clustering of municipality name variants within each state.

Rows are first aggregated to distinct names, so later steps don't depend on a municipality's size.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.functions.text import normalise_text, repair_encoding
from fleetmix.operators.components import connected_components
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize
from fleetmix.operators.one_edit import one_edit_groups
from fleetmix.sources.tables import read_sources
from fleetmix.vocabulary import MUNICIPALITY_KEY

_NORMALIZED_NAME_KEY = ("uf", "folded")


def count_name_variants(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Count the rows (`lines`) for each distinct state and municipality across both sources."""
    municipalities = (
        fuel.select(*MUNICIPALITY_KEY).union(types.select(*MUNICIPALITY_KEY)).dropna()
    )
    return municipalities.groupBy(*MUNICIPALITY_KEY).agg(
        *aliased_exprs(lines="count(*)")
    )


def add_canonical_names(variants: DataFrame) -> DataFrame:
    """Add `repaired`, `folded` and `canonical` names to the output of `count_name_variants`.

    `repaired` has its encoding fixed, `folded` is its normalised form, and `canonical` is the most
    frequent repaired name with that form.
    """
    repaired = with_columns(variants, repaired=repair_encoding("municipio"))
    variants = materialize(repaired.withColumn("folded", normalise_text("repaired")))
    canonical_names = (
        variants.groupBy(*_NORMALIZED_NAME_KEY, "repaired")
        .agg(*aliased_exprs(lines="sum(lines)"))
        .groupBy(*_NORMALIZED_NAME_KEY)
        .agg(*aliased_exprs(canonical="min(struct(-lines, repaired)).repaired"))
    )
    return lookup_join(variants, canonical_names, _NORMALIZED_NAME_KEY)


def cluster_name_variants(variants: DataFrame) -> DataFrame:
    """Cluster name variants whose normalised forms are connected by single-character edits.

    Takes the output of `count_name_variants`. Each cluster is named after its most frequent variant.
    """
    variants = materialize(variants.withColumn("folded", normalise_text("municipio")))
    node_aggs = aliased_exprs(
        lines="sum(lines)", size="count(*)", best="min(struct(-lines, municipio))"
    )
    # Typos cluster around the most frequent form, so giving it the lowest ID minimises edge updates.
    node_id_expr = "struct(-lines AS rarity, monotonically_increasing_id() AS number)"
    nodes = materialize(
        with_columns(
            variants.groupBy(*_NORMALIZED_NAME_KEY).agg(*node_aggs), node=node_id_expr
        )
    )

    groups = one_edit_groups(nodes, ["uf"], "folded", "node")
    edges = groups.selectExpr("array_min(members) AS hub", "explode(members) AS spoke")
    components = connected_components(edges, "hub", "spoke")
    nodes = materialize(
        with_columns(
            nodes.join(components, "node", "left"), root="coalesce(root, node)"
        )
    )

    cluster_aggs = aliased_exprs(
        cluster_name="min(best).municipio", members="sum(size)"
    )
    clusters = nodes.groupBy("root").agg(*cluster_aggs)
    cluster_lookup = lookup_join(nodes, clusters, ["root"]).select(
        *_NORMALIZED_NAME_KEY, "cluster_name", "members"
    )
    return lookup_join(variants, cluster_lookup, _NORMALIZED_NAME_KEY).select(
        *MUNICIPALITY_KEY, "cluster_name", "members"
    )


def canonical_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix encoding errors in names, and unify those that differ in case, accents or whitespace."""
    return add_canonical_names(count_name_variants(*read_sources(spark, data_dir)))


def place_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled municipality names across all years and both sources."""
    return cluster_name_variants(count_name_variants(*read_sources(spark, data_dir)))
