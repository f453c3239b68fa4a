from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from farfield import limits
from farfield.session import get_local_session
from tests import made_up
from tests.sessions import settings

pytest.register_assert_rewrite("tests.compare")

# Low thresholds, so a few hundred rows exercise the code paths for large and skewed data.
TIGHT_LIMITS = {
    limits.TASK_VALUES_KEY: 1_600,
    limits.BROADCAST_VALUES_KEY: 120,
    limits.SAMPLE_VALUES_KEY: 120,
    limits.HOT_ROWS_KEY: 100,
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # The test jobs are too short to benefit from the JVM's optimizing JIT compiler.
    session = get_local_session(
        settings={"spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def data_root() -> str:
    """Root directory of the sample tables at their three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small synthetic tables with ties, duplicates, dense clusters and invalid rows."""
    return made_up.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), rows=0)
