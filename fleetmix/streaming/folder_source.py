"""A streaming source of a directory's file names. Spark's built-in file source skips some names."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from fleetmix.sources.folders import Folder
from fleetmix.sources.paths import SharedPath


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `file_name` of every file in `folder`, emitting a micro-batch on each change.

    Each batch is a full listing, so consumers must track processed files to identify new ones.
    """
    spark.dataSource.register(_FolderListingSource)
    location = SharedPath(spark, folder).qualified()
    return (
        spark.readStream.format(_FolderListingSource.name())
        .option("location", location)
        .load()
    )


class _FolderListingSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "fleetmix_folder_listing"

    def schema(self) -> str:
        return "file_name string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingStreamReader(self.options["location"])


class _ListingStreamReader(DataSourceStreamReader):
    def __init__(self, location: str):
        self._location = location

    def initialOffset(self) -> dict:
        return {"fingerprint": ""}

    def latestOffset(self) -> dict:
        return {"fingerprint": Folder.listed_at(self._location).fingerprint()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._location)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield from Folder.listed_at(partition.value).listing.select(
            ["file_name"]
        ).to_batches()
