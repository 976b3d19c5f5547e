"""Build a SparkSession tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Input rows compress to under three bytes each, so even a file of a few megabytes is worth
    # splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Concurrent writers let each task write a dozen year partitions without sorting by year.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The JVM does not JIT-compile longer methods, which the widest plans here would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Revisions can arrive arbitrarily late, so streams keep every ID in state. Store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "fleetmix", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying `SQL_DEFAULTS` for keys not set by it or by `settings`.

    The Spark UI is disabled unless `settings` enables it.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
