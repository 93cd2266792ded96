import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from riskloom.diabetes import SCHEMAS
from riskloom.operators.skew import MIN_HOT_ROWS_SETTING
from riskloom.session import (
    CHECKPOINT_DIR_KEY,
    STARTUP_CONFIG,
    configure_session,
    settings,
)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(map=STARTUP_CONFIG)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture
def shared(spark, tmp_path_factory):
    """Provide an isolated checkpoint directory for the test."""
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR_KEY: str(checkpoint_dir)}):
            yield checkpoint_dir


@pytest.fixture
def small_hot_keys(spark):
    """Lower the hot key threshold so that even small tables are sliced and salted."""
    with settings(
        spark, {MIN_HOT_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "16"}
    ):
        yield


@pytest.fixture(params=["plain", "sliced"])
def either_plan(request):
    """Run a test once with the default plans and once with the skew-handling plans."""
    if request.param == "sliced":
        request.getfixturevalue("small_hot_keys")


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    """Return a dataset directory. The edge-case dataset also enables the skew-handling plans."""
    data_dir = data_root / request.param
    if request.param == "odd":
        if not data_dir.is_dir():
            pytest.skip("there are no tables with odd rows")
        request.getfixturevalue("small_hot_keys")
    return str(data_dir)


@pytest.fixture
def duck(tables):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'"
            )
        yield connection
