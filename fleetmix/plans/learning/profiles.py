"""Nearest-neighbor search and clustering of municipalities by their vehicle type shares."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import row_sum
from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.operators.clustering import fit_kmeans, nearest_centre
from fleetmix.operators.lineage import materialize
from fleetmix.operators.neighbours import nearest_neighbours
from fleetmix.operators.reshape import pivot_sums
from fleetmix.plans.lines import pivot_municipal_types, shares, filter_valid_types
from fleetmix.sources.tables import TYPES
from fleetmix.vocabulary import MUNICIPALITY_KEY, MUNICIPALITY_YEAR_KEY, TYPE_COLUMNS

PROFILE_FEATURES = tuple(shares(TYPE_COLUMNS, "type_total").values())


def find_nearest_neighbors(types: DataFrame, num_neighbors: int = 5) -> DataFrame:
    """Return each municipality's nearest neighbors in any state, by type shares over all years."""
    counts = pivot_sums(
        filter_valid_types(types), MUNICIPALITY_KEY, "tipo", "qtde", TYPE_COLUMNS
    )
    municipalities = with_columns(counts, type_total=row_sum(TYPE_COLUMNS)).filter(
        "type_total > 0"
    )
    return nearest_neighbours(
        municipalities, "struct(uf, municipio)", PROFILE_FEATURES, num_neighbors
    ).select(
        "id.*",
        *aliased_exprs(peer_uf="peer.uf", peer_municipio="peer.municipio"),
        "position",
        "distance"
    )


def assign_profile_clusters(types: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign a k-means `cluster` to each municipality and year. Cluster IDs are deterministic."""
    counts = materialize(pivot_municipal_types(types).filter("type_total > 0"))
    cluster_expr = nearest_centre(
        PROFILE_FEATURES, fit_kmeans(counts, PROFILE_FEATURES, num_clusters)
    )
    return counts.select(
        *MUNICIPALITY_YEAR_KEY,
        *aliased_exprs(vehicles="type_total", cluster=cluster_expr)
    )


def similar_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's five nearest neighbors by type mix, to benchmark its fuel mix."""
    return find_nearest_neighbors(TYPES.read(spark, data_dir))


def cluster_fleet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into four clusters by their yearly mix of vehicle types."""
    return assign_profile_clusters(TYPES.read(spark, data_dir))
