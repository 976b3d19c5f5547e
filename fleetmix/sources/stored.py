"""Crash-safe Parquet tables with atomic, partition-level updates.

Overwriting a partition in place loses data if the job fails midway, and the job cannot read from
the directory it is replacing. Instead, an update writes new directories and then commits a small
manifest listing the directories that make up the table. Uncommitted directories are never read.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmix.sources.paths import SharedPath
from fleetmix.sources.stages import YEAR_PARTITION_EXPR

SINGLE_PARTITION = "0"
MOST_ADDITIONS = 16
ROWS_PER_PART = 2**17
MAX_PARTITIONS = 2**14


def compute_partition_count(row_count: int) -> int:
    """Return the number of partitions `hash_partition_expr` uses for an estimated `row_count`."""
    return min(row_count // ROWS_PER_PART + 1, MAX_PARTITIONS)


def hash_partition_expr(keys: Collection[str], row_count: int) -> str:
    """Build a SQL expression that hashes `keys` into small partitions, sized for `row_count`."""
    return (
        f"int(pmod(xxhash64({', '.join(keys)}), {compute_partition_count(row_count)}))"
    )


@dataclass
class _Commit:
    version: int = 0
    batch: int = -1
    schema: str = ""
    part: str = ""
    folders: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table that supports one writer at a time.

    `part` is the integer SQL expression to partition by. Its values become directory names, so its
    cardinality must be bounded, as with years, months and `hash_partition_expr`.
    """

    spark: SparkSession
    folder: str
    schema: str
    part: str = YEAR_PARTITION_EXPR

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "StoredTable":
        """Open an existing table with the schema and partitioning of its latest commit."""
        latest = cls(spark, folder, schema="")._latest()
        if not latest.version:
            raise FileNotFoundError(f"Nothing has been committed to {folder}")
        return cls(spark, folder, latest.schema, latest.part)

    def as_committed(self) -> "StoredTable":
        """Return this table with its committed schema and partitioning, if it already exists."""
        return self.open(self.spark, self.folder) if self.exists() else self

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().version > 0

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1. Restarted jobs use it to skip replays."""
        return self._latest().batch

    def parts(self) -> list[int]:
        """Return the sorted IDs of the non-empty partitions."""
        return sorted(set(map(_parse_partition_id, self._latest().folders)))

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of all partitions, or only `parts`. Later updates don't affect it."""
        return self._read(_filter_by_partition(self._latest().folders, parts))

    def replace(
        self,
        df: DataFrame,
        parts: Collection[int] | None = None,
        batch: int = -1,
        *,
        gathered: bool = False,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`.

        Set `gathered` to skip the shuffle when each partition's rows are already in a single task.
        """
        new_folders = self._write(df, gathered=gathered)
        self._commit(
            new_folders, _filter_by_partition(self._latest().folders, parts), batch
        )

    def append(
        self,
        df: DataFrame,
        batch: int = -1,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append `df`, compacting whenever a partition has `MOST_ADDITIONS` writes at one level.

        Compaction is tiered, so a row is rewritten only a few times, and each compaction costs
        about as much as the data added since the previous one at that level. `condense` can reduce
        the compacted rows to a smaller, equivalent set.
        """
        self.replace(df, parts=(), batch=batch)
        for level in count():
            level_folders = [
                path
                for path in self._latest().folders
                if _parse_compaction_level(path) == level
            ]
            folder_counts = Counter(map(_parse_partition_id, level_folders))
            to_compact = [
                path
                for path in level_folders
                if folder_counts[_parse_partition_id(path)] >= MOST_ADDITIONS
            ]
            if not to_compact:
                return
            self._commit(
                self._write(condense(self._read(to_compact)), level + 1), to_compact
            )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories. Delete them only while the table is idle."""
        all_folders = {
            path
            for write_id in self._path("data").names()
            for path in self._folders_of(write_id)
        }
        return [
            f"{self.folder}/{path}"
            for path in sorted(all_folders - set(self._latest().folders))
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{f}" for f in folders)
        )

    def _write(
        self, df: DataFrame, level: int = 0, gathered: bool = False
    ) -> list[str]:
        write_id = f"{uuid.uuid4().hex}-{level}"
        partitioned_df = df.selectExpr(
            *StructType.fromDDL(self.schema).names, f"{self.part} AS part"
        )
        if not gathered and self.part not in (SINGLE_PARTITION, YEAR_PARTITION_EXPR):
            # Rebalance, or every task would write a small file to each of possibly many partitions.
            partitioned_df = partitioned_df.hint("rebalance", "part")
        partitioned_df.write.parquet(
            f"{self.folder}/data/{write_id}", partitionBy="part"
        )
        return self._folders_of(write_id)

    def _commit(self, added: list[str], superseded: list[str], batch: int = -1) -> None:
        latest = self._latest()
        folders = sorted({*latest.folders, *added} - set(superseded))
        commit = _Commit(
            latest.version + 1,
            max(batch, latest.batch),
            self.schema,
            self.part,
            folders,
        )
        self._record(commit.version).create_atomically(json.dumps(vars(commit)))

    def _folders_of(self, write_id: str) -> list[str]:
        names = self._path(f"data/{write_id}").names()
        return [f"data/{write_id}/{name}" for name in names if name.startswith("part=")]

    def _latest(self) -> _Commit:
        """Binary-search the consecutive versions for the latest commit, without listing the log."""
        upper_bound = 1
        while self._record(upper_bound).exists():
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._record(n).exists(),
        )
        return (
            _Commit(**json.loads(self._record(version).read_text()))
            if version
            else _Commit()
        )

    def _record(self, version: int) -> SharedPath:
        return self._path(f"commits/{version:012}.json")

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{relative_path}")


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _parse_compaction_level(folder: str) -> int:
    """Return how many times the directory's rows have been compacted."""
    return int(folder.split("/")[1].partition("-")[2] or 0)


def _filter_by_partition(
    folders: list[str], parts: Collection[int] | None
) -> list[str]:
    partition_ids = None if parts is None else set(parts)
    return [
        folder
        for folder in folders
        if partition_ids is None or _parse_partition_id(folder) in partition_ids
    ]
