import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from fleetmix.session import build_session
from tests.support.plans import assert_scalable
from tests.support.tables import make_edge_case_tables, write_data_folder


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-sets",
        default="awkward,sf0.001",
        help="what to check the queries on: 'awkward' and folders in TEST_DATA_DIR, with commas",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_set" in metafunc.fixturenames:
        data_sets = metafunc.config.getoption("--data-sets").split(",")
        metafunc.parametrize("data_set", data_sets, scope="module")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The default checkpoint file manager spawns a process for every rename on a local disk.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
        # Results must not depend on the session time zone, so use one with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("fleetmix-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def only_scalable_plans() -> Iterator[None]:
    """Assert a scalable query plan on every `parquet` write, `toArrow` and `toPandas` call."""

    def patch_action(cls: type, method_name: str, get_df: Callable) -> None:
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            assert_scalable(get_df(self))
            return original(self, *args, **kwargs)

        patcher.setattr(cls, method_name, wrapper)

    with pytest.MonkeyPatch.context() as patcher:
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
        patch_action(DataFrame, "toArrow", lambda df: df)
        patch_action(DataFrame, "toPandas", lambda df: df)
        yield


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test, and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force the large-input code paths on small data: no auto-broadcast, and many partitions."""
    monkeypatch.setattr("fleetmix.operators.ordered.ROWS_PER_WINDOW", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a data directory large enough to measure model accuracy."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def data_dir(data_set: str, awkward_dir: str) -> str:
    if data_set == "awkward":
        return awkward_dir
    return get_test_data_dir(data_set)
