import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with DST to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to the sample tables, which are large enough to train and evaluate models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
