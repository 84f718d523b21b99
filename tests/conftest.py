from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from chicane.session import build_session, overridden
from tests.history import TIGHT_LIMITS, make_dirty_history, write_history

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tables are tiny, so plan compilation dominates the runtime. The C1 JIT compiler suits that best.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_history(tmp_path_factory.mktemp("awkward"), **make_dirty_history())


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, TIGHT_LIMITS):
        yield
