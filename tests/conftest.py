"""Shared fixtures, including a single Spark session and the sample tables under TEST_DATA_DIR."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfwright.session import BROADCAST_BYTES, ROWS_PER_TASK, build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shelfwright-tests", "local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run the test twice: with defaults, then with broadcast joins off and every repeated key treated as skewed."""
    shuffle_config = {
        BROADCAST_BYTES: "-1",
        ROWS_PER_TASK: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_config if request.param == "shuffled" else {}):
        yield
