from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from shelfcast.session import build_session, session_settings
from tests.awkward_tables import write_edge_case_tables
from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Record query plans in simple mode with untruncated column lists, for tests that inspect them.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone with daylight saving; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_dir) -> str:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def source(tmp_path) -> str:
    return str(tmp_path / "source")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
