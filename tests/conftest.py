import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from loadgate import Warehouse
from loadgate.operators.joins import BROADCAST_LIMIT_SETTING
from loadgate.session import session_builder
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC time zone to expose time-zone-dependent results."""
    session = (
        session_builder("loadgate-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _get_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(small_data, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@contextmanager
def _temporary_spark_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@pytest.fixture(params=["true", "false"], ids=["ansi", "not-ansi"])
def either_ansi_mode(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[None]:
    with _temporary_spark_conf(spark, "spark.sql.ansi.enabled", request.param):
        yield


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, so that groups span partitions as they do at scale."""
    with _temporary_spark_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture
def nothing_fits_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast lookups to force the salted join used for large tables."""
    with _temporary_spark_conf(spark, BROADCAST_LIMIT_SETTING, "-1"):
        yield
