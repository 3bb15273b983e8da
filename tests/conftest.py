from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logloom.session import configure
from logloom.sinks.warehouse import Warehouse
from tests.support import awkward
from tests.support.build import write_tables
from tests.support.inputs import Inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with an unusual time zone offset to catch code that assumes UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        # Query planning dominates on small inputs, where the JVM's optimising compiler costs more than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
        )
        # Share generated classes across tests and streams to avoid recompiling them.
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield configure(session)
    session.stop()


@pytest.fixture
def setting(spark):
    """Temporarily override a Spark config value using `with setting(key, value):`."""

    @contextmanager
    def override_conf(key, value):
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return Inputs(write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return Inputs(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Inputs(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
