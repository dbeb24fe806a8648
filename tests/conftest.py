import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coinstrata import Lake
from coinstrata.session import build_session, get_local_conf
from tests.awkward_market import write_edge_case_market


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a non-UTC time zone that has a DST transition within the test dates."""
    settings = get_local_conf() | {
        "spark.driver.memory": "4g",
        # On inputs this small, the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("coinstrata tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return Lake.temporary(spark)


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Return the path to a sample extract of about 200 coins."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample extracts, such as sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the path to a small synthetic extract with many ties, nulls and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_market(spark, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session", params=["sample_market", "awkward_market"])
def market(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
