import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import write_tables
from tests.tangled import generate_edge_case_tables
from trailkeeper.session import build_session
from trailkeeper.sources.table import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Sydney starts DST on 5 October 2025, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so jobs use their large-scale code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def tangled_dir(
    tangled: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("tangled"), **tangled)


@pytest.fixture
def quarantine(spark: SparkSession, tmp_path: Path) -> Table:
    return Table(spark, str(tmp_path / "quarantine"))
