"""Merge revisions into the stored fuel counts."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import finite_or_null, strict_sum
from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.operators.joins import has_hot_key, lookup_join
from fleetmix.operators.lineage import discard, materialize_with_metrics
from fleetmix.operators.partitioning import scanning_by_rows
from fleetmix.operators.totals import aggregate_by_partition
from fleetmix.sources.paths import create_scratch_folder
from fleetmix.sources.stored import StoredTable, hash_partition_expr
from fleetmix.sources.tables import FUEL, REVISIONS
from fleetmix.vocabulary import FUEL_KEY, MUNICIPALITY_KEY

# Structs compare field by field, so the maximum is the revision that takes precedence.
REVISION_PRECEDENCE = f"struct(revised_at, revision_id, withdrawn, {finite_or_null('quantidade')} AS quantidade)"
_COUNTS_SCHEMA = (
    "ano string, uf string, municipio string, combustivel string, quantidade double"
)
_REVISED_SCHEMA = (
    f"{_COUNTS_SCHEMA}, revision_id bigint, revised_at timestamp, withdrawn boolean"
)


def aggregate_by_key(fuel: DataFrame, num_rows: int | None = None) -> DataFrame:
    """Sum the published counts per key. The sum is null if any of the key's counts is missing.

    If `num_rows` is given, the result is partitioned by `hash_partition_expr` on municipality.
    """
    aggregations = {"quantidade": strict_sum("quantidade")}
    if num_rows is None:
        return fuel.groupBy(*FUEL_KEY).agg(*aliased_exprs(**aggregations))
    is_skewed = has_hot_key(fuel, MUNICIPALITY_KEY)
    return aggregate_by_partition(
        fuel,
        FUEL_KEY,
        aggregations,
        together=MUNICIPALITY_KEY,
        size=num_rows,
        hot=is_skewed,
    )


def get_published_counts(fuel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Filter `fuel` to the keys in `revisions`, then apply `aggregate_by_key` to those rows."""
    revised_keys = revisions.select(*FUEL_KEY).distinct()
    return aggregate_by_key(
        lookup_join(fuel, revised_keys, FUEL_KEY, "semi", sparse=True)
    )


def winners(revisions: DataFrame, keys: Sequence[str] = FUEL_KEY) -> DataFrame:
    """Return the latest revision for each key, with non-finite counts set to null."""
    latest = revisions.groupBy(*keys).agg(
        *aliased_exprs(winner=f"max({REVISION_PRECEDENCE})")
    )
    return latest.select(*keys, "winner.*")


def open_key_totals(folder: str, fuel: DataFrame) -> StoredTable:
    """Open the table of `aggregate_by_key` totals, stored in small partitions by municipality.

    `fuel` is read only if the table is missing and has to be built.
    """
    spark = fuel.sparkSession
    if not StoredTable(spark, folder, _COUNTS_SCHEMA).exists():
        num_rows = fuel.count()
        table = StoredTable(
            spark,
            folder,
            _COUNTS_SCHEMA,
            hash_partition_expr(MUNICIPALITY_KEY, num_rows),
        )
        counts = aggregate_by_key(fuel, num_rows)
        with scanning_by_rows(spark, num_rows):
            table.replace(counts, gathered=True)
    return StoredTable.open(spark, folder)


@dataclass(frozen=True)
class StoredTally:
    """Merge-on-read fuel counts by key: an immutable `published` table plus `revised` overrides.

    Both tables use the same partitioning. Withdrawals are kept as tombstones, so that an older
    revision cannot restore a deleted key.
    """

    published: StoredTable
    revised: StoredTable

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "StoredTally":
        """Open the existing fuel counts in `folder`."""
        published = StoredTable.open(spark, folder)
        revised = StoredTable(
            spark, f"{folder}/revised", _REVISED_SCHEMA, published.part
        )
        return cls(published, revised)

    @classmethod
    def open_or_build(cls, folder: str, fuel: DataFrame) -> "StoredTally":
        """Open the fuel counts in `folder`, building them from `fuel` first if they are missing."""
        open_key_totals(folder, fuel)
        return cls.open(fuel.sparkSession, folder)

    def merge(self, revisions: DataFrame) -> list[int]:
        """Merge revisions and return the affected partitions. Idempotent and order-independent."""
        incoming = materialize_with_metrics(
            winners(revisions), parts=f"collect_set({self.revised.part})"
        )
        self.revised.append(incoming.frame, condense=winners)
        discard(incoming.frame)
        return incoming.metrics["parts"]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read current counts from all or some partitions, with their last revision ID, if any."""
        latest = materialize_with_metrics(winners(self.revised.read(partitions)))
        published = self.published.read(partitions)
        revised_keys = latest.select(*FUEL_KEY)
        unchanged = lookup_join(published, revised_keys, FUEL_KEY, "anti", sparse=True)
        upserts = latest.frame.filter("NOT withdrawn").select(
            *unchanged.columns, "revision_id"
        )
        return with_columns(unchanged, revision_id="bigint(NULL)").union(upserts)


def run_merge(
    spark: SparkSession, fuel_path: str, revisions_path: str, output_dir: str
) -> DataFrame:
    """Merge revisions into the stored fuel counts, building the table first if it is missing."""
    table = StoredTally.open_or_build(
        f"{output_dir}/fuel_tally", FUEL.load(spark, fuel_path)
    )
    table.merge(REVISIONS.load(spark, revisions_path))
    return table.read()


def merge_fuel_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fuel counts, then apply the revision feed's inserts, updates and deletes."""
    output_dir = create_scratch_folder(spark, "merge")
    return run_merge(spark, FUEL.path(data_dir), REVISIONS.path(data_dir), output_dir)
