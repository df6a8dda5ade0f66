"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""

import os
from pathlib import Path

import pytest

from reelmill import Lake, build_session
from tests.messy import make_messy_tables
from tests.support import make_df, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with a large UTC offset and daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), make_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark, "test")


@pytest.fixture
def table(spark):
    """Build a DataFrame from an input table name or DDL schema, and rows given as tuples or dicts."""
    return lambda schema, *rows: make_df(spark, schema, rows)


@pytest.fixture
def settings(spark):
    """Override the Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
