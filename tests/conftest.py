import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landloom import Namespace
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Query planning dominates on tiny tables. These three settings speed it up without affecting results.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Deliberately unusual: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    namespace = Namespace(spark, str(tmp_path_factory.mktemp("odd")))
    write_edge_case_tables(namespace)
    return namespace.root


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    namespace = Namespace(spark, str(tmp_path_factory.mktemp("empty")))
    write_empty_tables(namespace)
    return namespace.root


@pytest.fixture
def source(spark, tmp_path):
    return Namespace(spark, str(tmp_path / "source"))


@pytest.fixture
def target(spark, tmp_path):
    return Namespace(spark, str(tmp_path / "target"))
