import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sparkmart.operators import partitioning
from sparkmart.session import build_session
from tests.messy_tables import write_messy_tables

pytest.register_assert_rewrite("tests.comparison", "tests.worked")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    if active_session := SparkSession.getActiveSession():
        return active_session
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of jobs that are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        # Results must not depend on the time zone, so use one with a large, fractional-hour UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("messy")
    write_messy_tables(folder)
    return str(folder)


@pytest.fixture
def rows_per_task(monkeypatch) -> int:
    """Lower the target rows per task so that a few thousand rows span many tasks."""
    target_rows = 200
    monkeypatch.setattr(partitioning, "COMBINED_ROWS_PER_TASK", target_rows)
    monkeypatch.setattr(partitioning, "SORTED_ROWS_PER_TASK", target_rows)
    return target_rows


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        spark.conf.set(name, value)
