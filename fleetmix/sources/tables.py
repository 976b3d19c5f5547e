"""Input table definitions: their schemas and locations within a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as the file or directory `<name>.parquet` in a data directory."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [column.split()[0] for column in self.schema.split(",")]

    def path(self, data_dir: str) -> str:
        """Return the table's path within `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table's declared columns from `path`."""
        return spark.read.schema(self.schema).parquet(str(path)).select(*self.columns)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `data_dir`."""
        return self.load(spark, self.path(data_dir))


FUEL = Table(
    "fuel_raw",
    "uf string, municipio string, combustivel string, quantidade double, ano string",
)
TYPES = Table(
    "type_raw", "uf string, municipio string, tipo string, qtde double, ano string"
)
EDITIONS = Table("type_editions", f"{TYPES.schema}, issued_at timestamp")
REVISIONS = Table(
    "fuel_revisions",
    f"revision_id bigint, {FUEL.schema}, withdrawn boolean, "
    "revised_at timestamp, received_at timestamp",
)

_PACKED_FOLDER_SCHEMA = "file_name string, modified_at timestamp, content binary"
FUEL_WORKBOOKS = Table("fuel_workbooks", _PACKED_FOLDER_SCHEMA)
TYPE_WORKBOOKS = Table("type_workbooks", _PACKED_FOLDER_SCHEMA)


def read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw fuel and vehicle type tables from `data_dir`."""
    return FUEL.read(spark, data_dir), TYPES.read(spark, data_dir)
